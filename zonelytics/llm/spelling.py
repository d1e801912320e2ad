"""Group words with the spellings that differ from them by one letter.

The letters of a word, counted, are a set: its first ``a``, its second ``a``,
and so on.  One inserted or deleted letter changes that set in one place, a
replaced one in two.  If the alphabet is cut into four parts, the changes lie in
at most two of them, and the letters of the other two parts are the same in both
words.  So each word gets one signature for each choice of two parts, and words
that are one edit apart share at least one signature, without exception.

Anagrams share all signatures.  An edit leaves either the first or the last
letters of a word alone, so each signature is split by both: words then meet
only if one of these ends is equal too.  What meets is compared letter by letter.
"""

from __future__ import annotations

from itertools import combinations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelytics.llm.storage import written

#: Letters by how common they are in European languages; dealt out in turn, they fill the parts evenly.
COMMON_FIRST = "eaionrstlduchmpgbfyvwkzxjq"
PARTS = 4
#: Letters at a word's start and end; a word has at least twice as many, so that one edit can't touch both.
END = 3
#: How many times as frequent a spelling is than the variants that it stands for.
RATIO = 5


def count_words(words: DataFrame, *, word_column: str = "word", min_length: int = 2 * END, min_count: int = 5) -> DataFrame:
    """``word`` and ``n``, its number of rows, for words of a least length and count; null words don't count."""
    if min_length < 2 * END:
        raise ValueError(f"words need at least {2 * END} letters")
    word = F.col(f"`{word_column}`").alias("word")
    return words.select(word).where(F.char_length("word") >= min_length).groupBy("word").agg(
        F.count("*").alias("n")).where(F.col("n") >= min_count)


def near_words(counted: DataFrame) -> DataFrame:
    """Pairs of words one edit apart, each way: ``word``, ``n``, ``near`` and ``near_n``."""
    keyed = counted.select("word", "n", F.explode(F.array(*_signatures())).alias("key"))
    # A small file of words makes many times as many keys, too many to send to every task, so both sides are shuffled.
    a, b = keyed.alias("a").hint("merge"), keyed.alias("b")
    one_edit = F.levenshtein(F.col("a.word"), F.col("b.word"), 1) == 1
    pairs = a.join(b, (F.col("a.key") == F.col("b.key")) & (F.col("a.word") < F.col("b.word")) & one_edit)
    pairs = pairs.select(F.col("a.word").alias("x"), F.col("a.n").alias("x_n"), F.col("b.word").alias("y"), F.col("b.n").alias("y_n")).distinct()
    return pairs.select(F.explode(F.array(
        F.struct(F.col("x").alias("word"), F.col("x_n").alias("n"), F.col("y").alias("near"), F.col("y_n").alias("near_n")),
        F.struct(F.col("y").alias("word"), F.col("y_n").alias("n"), F.col("x").alias("near"), F.col("x_n").alias("near_n")))).alias("p")).select("p.*")


def _signatures() -> list:
    """Hashes of the sorted letters of two parts with one end of the word."""
    letters = F.array_join(F.array_sort(F.split("word", "")), "")
    kept = []
    for chosen in combinations(range(PARTS), 2):
        dropped = "".join(c for i, c in enumerate(COMMON_FIRST) if i % PARTS not in chosen)
        # Letters beyond the list belong to the first part.
        part = F.translate(letters, dropped, "") if 0 in chosen else F.regexp_replace(
            letters, f"[^{''.join(c for i, c in enumerate(COMMON_FIRST) if i % PARTS in chosen)}]", "")
        kept.append(part)
    ends = F.substring("word", 1, END), F.substring("word", -END, END)
    return [F.xxhash64(F.lit(2 * i + j), part, end) for i, part in enumerate(kept) for j, end in enumerate(ends)]


def group_spellings(words: DataFrame, *, word_column: str = "word", min_length: int = 2 * END, min_count: int = 5) -> DataFrame:
    """Each frequent word with its usual spelling.

    ``words`` has a row for each occurrence.  Returns, for every word of at
    least ``min_length`` letters and ``min_count`` rows:

    * ``n``: its rows; ``n_near``: how many such words are one inserted, deleted or replaced letter away;
    * ``form``, ``form_n``: the most frequent of those (of equals, the first in code point order), if it has
      at least five times the word's rows, else null;
    * ``root``: what is reached by going from form to form; the word itself if it has none.

    Null and short words take no part, other columns are ignored, and no words
    give an empty table.  Case and accents count as they are.
    """
    counted = written(count_words(words, word_column=word_column, min_length=min_length, min_count=min_count), "words")
    best = F.min(F.struct((-F.col("near_n")).alias("turn"), F.col("near").alias("word"), F.col("near_n").alias("n")))
    near = near_words(counted).groupBy("word").agg(F.count("*").alias("n_near"), best.alias("best"))
    formed = F.col("best.n") >= RATIO * F.col("n")
    found = written(counted.join(near, "word", "left").select(
        "word", "n", F.coalesce("n_near", F.lit(0)).alias("n_near"),
        F.when(formed, F.col("best.word")).alias("form"), F.when(formed, F.col("best.n")).alias("form_n")), "spellings")
    roots = _followed(found.where("form IS NOT NULL").select("word", F.col("form").alias("root")))
    return found.join(roots, "word", "left").select(
        "word", "form", F.coalesce("root", "word").alias("root"), "n", "n_near", "form_n")


def _followed(links: DataFrame) -> DataFrame:
    """The links ``word``-``root`` carried on to their last word, twice as far in each round.

    Counts grow at least fivefold from word to form, so there are no circles and a few rounds suffice.
    """
    while True:
        onward = links.select(F.col("word").alias("root"), F.col("root").alias("next"))
        step = written(links.join(onward, "root", "left").select("word", F.coalesce("next", "root").alias("root"), F.col("next").isNotNull().alias("moved")), "roots")
        links = step.select("word", "root")
        if step.where("moved").isEmpty():
            return links
