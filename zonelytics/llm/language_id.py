"""Languages of web pages from several kinds of evidence, joined by Bayes' rule.

The text is judged by letter trigrams counted per language over labelled
documents.  Three more witnesses speak for a page: the language its markup
declares, the suffix of its address, and the other pages of its host.  How far
a witness can be trusted is learnt from the pages themselves: grouped sums of
the text judgements say how often each declaration or suffix goes with each
language.  A host's prior is smoothed towards its domain's and that towards
the whole table's, so a host with one page adds little and a large one much.
A page never counts as evidence for itself.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from zonelytics.llm.arrow_text import coded_words, segment_sums, text_slices, trigram_bins
from zonelytics.llm.storage import written

BINS = 1 << 16
#: Trigrams of a text depend on each other; as evidence, a text counts as this many free ones at most.
FREE_TRIGRAMS = 12.0
#: Pages that a domain's prior is worth for its hosts, and the table's for a domain.
PRIOR_PAGES = 5.0
_HIDDEN = r"(?is)<script\b.*?</script>|<style\b.*?</style>|<!--.*?-->|<[^>]*>|&#?\w+;"


def trigram_model(documents: DataFrame, text_column: str = "text", language_column: str = "lang") -> tuple[list[str], np.ndarray]:
    """Languages, and the log-probability of each trigram bin in each, from all labelled documents.

    The model has a fixed number of bins for each language, whatever the table's size.
    """

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        totals: dict[str, np.ndarray] = {}
        for rows, texts in text_slices(batches, "text"):
            codes, offsets, words = coded_words(pc.utf8_lower(texts))
            bins, starts = trigram_bins(words, BINS)
            languages = rows.column(1).dictionary_encode()
            of_word = np.repeat(languages.indices.to_numpy(), np.diff(offsets))
            for i, language in enumerate(languages.dictionary.to_pylist()):
                often = np.bincount(codes[of_word == i], minlength=len(words))
                seen = np.bincount(bins, weights=np.repeat(often, np.diff(starts)), minlength=BINS)
                totals[language] = totals.get(language, 0) + seen
        for language, seen in totals.items():
            used = np.flatnonzero(seen)
            yield pa.RecordBatch.from_arrays([pa.array([language] * len(used), pa.string()), pa.array(used), pa.array(seen[used])],
                                             names=["language", "bin", "n"])

    labelled = documents.where(F.col(f"`{language_column}`").isNotNull()).select(
        F.col(f"`{text_column}`").alias("text"), F.col(f"`{language_column}`").alias("language"))
    rows = labelled.mapInArrow(count, "language string, bin long, n double").groupBy("language", "bin").agg(
        F.sum("n").alias("n")).toArrow()
    names = sorted(pc.unique(rows["language"]).to_pylist())
    counts = np.full((BINS, len(names)), 0.5)
    for i, name in enumerate(names):
        own = rows.filter(pc.equal(rows["language"], name))
        counts[own["bin"].to_numpy(), i] += own["n"].to_numpy()
    return names, np.log(counts / counts.sum(axis=0)).astype(np.float32)


def judge_texts(pages: DataFrame, model: np.ndarray) -> DataFrame:
    """Replace ``html`` by ``p``: the probability of each language from the visible text alone."""
    count = model.shape[1]
    at = pages.columns.index("html")
    kept = [*pages.columns[:at], *pages.columns[at + 1:], "p"]

    def judge(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, texts in text_slices(batches, "html"):
            visible = pc.utf8_lower(pc.replace_substring_regex(texts, _HIDDEN, " "))
            codes, offsets, words = coded_words(visible)
            bins, starts = trigram_bins(words, BINS)
            number = segment_sums(np.diff(starts)[codes], offsets)
            sums = np.stack([segment_sums(segment_sums(model[bins, i].astype(float), starts)[codes], offsets)
                             for i in range(count)], axis=1)
            mean = sums / np.maximum(number, 1)[:, None]
            weight = np.exp((mean - mean.max(axis=1, keepdims=True)) * np.minimum(number, FREE_TRIGRAMS)[:, None])
            p = weight / weight.sum(axis=1, keepdims=True)
            columns = [c for i, c in enumerate(rows.columns) if i != at]
            yield pa.RecordBatch.from_arrays([*columns, pa.array(list(p), pa.list_(pa.float64()))],
                                             names=kept)

    fields = [f"`{f.name}` {f.dataType.simpleString()}" for f in pages.schema if f.name != "html"]
    return pages.mapInArrow(judge, ", ".join([*fields, "p array<double>"]))


def identify_languages(pages: DataFrame, documents: DataFrame, *, id_column: str = "page_id", url_column: str = "url",
                       html_column: str = "html") -> DataFrame:
    """The language of every page: id column, ``language``, ``probability``, ``text_language``, ``declared``, ``suffix``.

    Missing evidence (no text, no declaration, no host) is passed over.  A page
    with none gets the most common language.  Without labelled documents the
    languages are unknown and ``language`` is null.  Ties go to the language
    that sorts first.
    """
    url, html = F.coalesce(F.col(f"`{url_column}`"), F.lit("")), F.coalesce(F.col(f"`{html_column}`"), F.lit(""))
    host = F.lower(F.regexp_extract(url, r"(?s)^.*?://([^/?#:]*)", 1))
    declared = F.lower(F.regexp_extract(html, r"""(?i)<html\b[^>]*?\slang\s*=\s*["']?([a-z]+)""", 1))
    rows = pages.select(F.col(f"`{id_column}`").alias("id"), host.alias("host"), declared.alias("declared"), html.alias("html"))
    names, model = trigram_model(documents)
    if not names:
        return rows.select(F.col("id").alias(id_column), F.lit(None).cast("string").alias("language"),
                           F.lit(None).cast("double").alias("probability"),
                           F.lit(None).cast("string").alias("text_language"), "declared", F.lit("").alias("suffix"))
    each = range(len(names))
    judged = judge_texts(rows, model).withColumns({
        "suffix": F.when(F.col("host").contains("."), F.substring_index("host", ".", -1)).otherwise(""),
        "domain": F.substring_index("host", ".", -2)})
    judged = written(judged, "page-evidence")

    def sums(*by: str) -> DataFrame:
        total = F.array(*[F.coalesce(F.sum(F.col("p")[i]), F.lit(0.0)) for i in each])
        return judged.groupBy(*by).agg(total.alias(f"of_{by[-1]}" if by else "of_all"))

    whole = sums().first()[0]
    share = [(x + 1) / (sum(whole) + len(whole)) for x in whole]
    found = judged
    for by in ("declared", "suffix", "domain", "host"):
        found = found.join(sums(by), by)
    others = lambda column, i: F.greatest(F.col(column)[i] - F.col("p")[i], F.lit(0.0))
    number = lambda column: sum(others(column, i) for i in each)

    def witness(name: str, i: int) -> Column:
        """Log of how often pages of language i carry this value, with one page spread like the whole table."""
        return F.when(F.col(name) == "", 0.0).otherwise(F.ln((others(f"of_{name}", i) + share[i]) / (whole[i] + 1)))

    def prior(i: int) -> Column:
        domain = (others("of_domain", i) + PRIOR_PAGES * share[i]) / (number("of_domain") + PRIOR_PAGES)
        return F.when(F.col("host") == "", share[i]).otherwise(
            (others("of_host", i) + PRIOR_PAGES * domain) / (number("of_host") + PRIOR_PAGES))

    # The text's own judgement was made under even priors, so it enters as a likelihood.
    scores = F.array(*[F.ln(F.col("p")[i] + 1e-12) + witness("declared", i) + witness("suffix", i) + F.ln(prior(i)) for i in each])
    best = lambda array: F.element_at(F.array(*map(F.lit, names)), F.array_position(array, F.array_max(array)).cast("int"))
    return found.withColumn("scores", scores).select(
        F.col("id").alias(id_column), best(F.col("scores")).alias("language"),
        (1 / F.aggregate("scores", F.lit(0.0), lambda a, x: a + F.exp(x - F.array_max("scores")))).alias("probability"),
        best(F.col("p")).alias("text_language"), "declared", "suffix")
