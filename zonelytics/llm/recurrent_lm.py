"""Log-likelihood of whole documents under a gated recurrent word model.

Words are counted over all training documents.  The most frequent ones, with
an entry for all others, are the network's vocabulary, arranged in classes: the
output first names the class, then the word within it, so a step costs two
small softmaxes.  A word behind the common entry has its smoothed share of the
counts there, which makes the whole a probability over all words.  The network
learns by backpropagation through windows of a text.  The state goes on from
window to window, in training and in scoring, so a word is judged by all that
came before it.
"""

from __future__ import annotations

from collections.abc import Iterable, Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from zonelytics.llm.arrow_text import flat_lists, segment_sums, text_slices
from zonelytics.llm.storage import written

#: Classes, and words in each; the last place of the last class stands for all other words.
CLASSES = 128
VOCABULARY = CLASSES * CLASSES
#: Words whose counts every task holds; the counts of rarer ones are joined.
HEAD = 50_000
STATE = 24
WINDOW = 32
#: Texts, those with the smallest hashes of their ids, that give the network its start before the tasks go on with it in parallel.
START = 2_000
#: Bytes of text from which a task picks texts of like length to train on together.
SLICE = 32 << 20
Weights = dict[str, np.ndarray]


def word_tokens(texts: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array]:
    """Words in small A-Z and an end mark for each text, written as an empty word: codes, offsets, distinct words."""
    words, offsets = flat_lists(pc.ascii_split_whitespace(pc.ascii_lower(texts)))
    coded = words.dictionary_encode()
    distinct = coded.dictionary
    if not len(distinct) or not pc.any(pc.equal(distinct, "")).as_py():
        distinct = pa.concat_arrays([distinct, pa.array([""], distinct.type)])
    end = pc.index(distinct, pa.scalar("", distinct.type)).as_py()
    codes = coded.indices.to_numpy()
    real = codes != end  # white space at the edges of a text leaves empty words
    owner = np.repeat(np.arange(len(texts)), np.diff(offsets))[real]
    sizes = np.bincount(owner, minlength=len(texts)) + 1
    ends = np.cumsum(sizes)
    out = np.full(int(ends[-1]) if len(ends) else 0, end, np.int64)
    inner = np.ones(len(out), bool)
    inner[ends - 1] = False
    out[inner] = codes[real]
    return out, np.concatenate([[0], ends]), distinct


def count_words(texts: DataFrame) -> DataFrame:
    """(``word``, ``n``) over the training texts."""

    def count(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for _, own in text_slices(batches, "text"):
            codes, _, words = word_tokens(own)
            often = np.bincount(codes, minlength=len(words))
            yield pa.RecordBatch.from_arrays([words.cast(pa.string()), pa.array(often)], names=["word", "n"])

    return texts.where("train").select("text").mapInArrow(count, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def new_weights(often: np.ndarray | None = None) -> Weights:
    """Small random weights.  With counts of the vocabulary's entries, predictions start from these."""
    draw = np.random.default_rng(0).standard_normal
    shape = {"E": (VOCABULARY + 1, 3 * STATE), "U": (STATE, 3 * STATE), "C": (STATE, CLASSES), "c": (CLASSES,),
             "W": (CLASSES, STATE, CLASSES), "w": (CLASSES, CLASSES)}
    weights = {k: (draw(s) * (0 if k in "cw" else 0.1)).astype(np.float32) for k, s in shape.items()}
    if often is not None:
        table = often.reshape(CLASSES, CLASSES) + 0.01
        weights["w"], weights["c"] = np.log(table).astype(np.float32), np.log(table.sum(axis=1)).astype(np.float32)
    return weights


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -20, 20)))


def _steps(weights: Weights, state: np.ndarray, inputs: np.ndarray) -> tuple[np.ndarray, list]:
    """States before each prediction of a window (time, text, unit), the last being the next start; gates for training."""
    states, gates = [state], []
    for words in inputs:
        x, u = weights["E"][words], state @ weights["U"]
        both = _sigmoid(x[:, :2 * STATE] + u[:, :2 * STATE])
        z, r = both[:, :STATE], both[:, STATE:]
        new = np.tanh(x[:, 2 * STATE:] + r * u[:, 2 * STATE:])
        gates.append((z, r, new, u[:, 2 * STATE:]))
        state = state + z * (new - state)
        states.append(state)
    return np.stack(states), gates


def _chosen(scores: np.ndarray, at: np.ndarray, slopes: bool) -> np.ndarray:
    """Log-softmax of one entry in each row; with ``slopes``, the scores become the slopes of its negative."""
    rows = np.arange(len(at))
    scores -= scores.max(axis=1, keepdims=True)
    result = scores[rows, at]
    np.exp(scores, out=scores)
    total = scores @ np.ones(scores.shape[1], scores.dtype)
    if slopes:
        scores /= total[:, None]
        scores[rows, at] -= 1
    return result - np.log(total)


def _output(weights: Weights, states: np.ndarray, words: np.ndarray, slopes: Weights | None = None):
    """Log-probability of each word after each state; with ``slopes``, also adds to them and returns the states' slope."""
    order = np.argsort(words, kind="stable")  # the words of a class lie together, so their states are read in one piece
    kind, place, states = words[order] // CLASSES, words[order] % CLASSES, states[order]
    learn = slopes is not None
    error = states @ weights["C"] + weights["c"]
    found = _chosen(error, kind, learn)
    if learn:
        slopes["C"] += states.T @ error
        slopes["c"] += error.sum(axis=0)
        moved = error @ weights["C"].T
    edges = np.searchsorted(kind, np.arange(CLASSES + 1))
    for k in np.flatnonzero(np.diff(edges)):
        own = slice(edges[k], edges[k + 1])
        error = states[own] @ weights["W"][k] + weights["w"][k]
        found[own] += _chosen(error, place[own], learn)
        if learn:
            slopes["W"][k] += states[own].T @ error
            slopes["w"][k] += error.sum(axis=0)
            moved[own] += error @ weights["W"][k].T
    result, back = np.empty_like(found), None
    result[order] = found
    if learn:
        back = np.empty_like(moved)
        back[order] = moved
    return result, back


def windows(codes: np.ndarray, offsets: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray, np.ndarray, bool]]:
    """(texts still running, inputs, targets, start) for each window, longest texts first; -1 fills ended texts."""
    sizes = np.diff(offsets)
    order = np.argsort(-sizes, kind="stable")
    for at in range(0, int(sizes.max(initial=0)), WINDOW):
        live = order[:np.searchsorted(-sizes[order], -at, side="left")]
        wide = offsets[live][None, :] + at + np.arange(-1, WINDOW)[:, None]
        inside = wide < offsets[live + 1][None, :]
        words = np.where(inside, codes[np.minimum(wide, len(codes) - 1)], -1)
        if at == 0:
            words[0] = VOCABULARY  # the start of a text
        yield live, np.where(words[:-1] < 0, VOCABULARY, words[:-1]), words[1:], at == 0


def like_lengths(offsets: np.ndarray, texts: int) -> Iterator[np.ndarray]:
    """Groups of texts of like length, in a random but fixed order, so that few steps are taken for single long texts."""
    order = np.argsort(-np.diff(offsets), kind="stable")
    groups = [order[at:at + texts] for at in range(0, len(order), texts)]
    for i in np.random.default_rng(0).permutation(len(groups)):
        yield groups[i]


def row_sums(rows: np.ndarray, values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """The distinct rows and the sum of the values of each."""
    order = np.argsort(rows, kind="stable")
    rows = rows[order]
    first = np.flatnonzero(np.append(True, rows[1:] != rows[:-1]))
    return rows[first], np.add.reduceat(values[order], first, axis=0)


def train(weights: Weights, codes: np.ndarray, offsets: np.ndarray, rate: float = 0.01, texts: int = 64) -> Weights:
    """One pass of truncated backpropagation (Adam), over some texts of like length at a time.

    The input weights of a word change only in windows that hold it.
    """
    mean, square = ({k: np.zeros_like(v) for k, v in weights.items()} for _ in range(2))
    weights, turn = {k: v.copy() for k, v in weights.items()}, 0
    for group in like_lengths(offsets, texts):
        sizes = offsets[group + 1] - offsets[group]
        part = np.concatenate([[0], np.cumsum(sizes)])
        state = None
        for live, inputs, targets, start in windows(codes[np.repeat(offsets[group] - part[:-1], sizes) + np.arange(part[-1])], part):
            state = np.zeros((len(live), STATE), np.float32) if start else state[:len(live)]
            states, gates = _steps(weights, state, inputs)
            slopes = {k: np.zeros_like(v) for k, v in weights.items() if k != "E"}
            real = targets >= 0
            back = np.zeros_like(states[1:])
            back[real] = _output(weights, states[1:][real], targets[real], slopes)[1]
            slopes["U"], into = through_time(weights, states, gates, back)
            touched, slopes["E"] = row_sums(inputs.ravel(), into.reshape(-1, 3 * STATE))
            turn += 1
            for k, slope in slopes.items():
                at = touched if k == "E" else slice(None)
                slope = slope / float(max(1, real.sum()))
                m, q = mean[k][at], square[k][at]
                m *= 0.9
                m += 0.1 * slope
                slope *= slope
                q *= 0.99
                q += 0.01 * slope
                mean[k][at], square[k][at] = m, q
                step = np.sqrt(q / (1 - 0.99 ** turn), out=slope)
                step += 1e-6
                weights[k][at] -= np.divide(m, step, out=step) * (rate / (1 - 0.9 ** turn))
            state = states[-1]
    return weights


def through_time(weights: Weights, states: np.ndarray, gates: list, back: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Slopes of the state's weights and of each step's input, from those of the states, back through a window."""
    after, inner, into = np.zeros_like(back[0]), np.zeros_like(weights["U"]), np.empty((*back.shape[:2], 3 * STATE), back.dtype)
    for t in range(len(back) - 1, -1, -1):
        z, r, new, u = gates[t]
        after = after + back[t]
        d_new = after * z * (1 - new * new)
        into[t, :, :STATE] = after * (new - states[t]) * z * (1 - z)
        into[t, :, STATE:2 * STATE] = d_new * u * r * (1 - r)
        into[t, :, 2 * STATE:] = d_new
        d_u = into[t].copy()
        d_u[:, 2 * STATE:] *= r
        inner += states[t].T @ d_u
        after = after * (1 - z) + d_u @ weights["U"].T
    return inner, into


def log_likelihoods(weights: Weights, codes: np.ndarray, offsets: np.ndarray) -> np.ndarray:
    """Natural log-probability of each text, its state carried over all windows."""
    result, state = np.zeros(len(offsets) - 1), None
    for live, inputs, targets, start in windows(codes, offsets):
        state = np.zeros((len(live), STATE), np.float32) if start else state[:len(live)]
        states = _steps(weights, state, inputs)[0]
        real = targets >= 0
        result += np.bincount(np.broadcast_to(live, targets.shape)[real], _output(weights, states[1:][real], targets[real])[0], len(result))
        state = states[-1]
    return result


#: Weights on their way between tasks: pieces of one long row, times the number of tokens they were learned from.
PACKED = "part int, seen double, x array<float>"
PIECE = 1 << 14


def packed(weights: Weights, seen: int) -> pa.RecordBatch:
    flat = np.concatenate([weights[k].ravel() for k in sorted(weights)])
    pieces = [flat[at:at + PIECE] for at in range(0, len(flat), PIECE)]
    return pa.RecordBatch.from_arrays(
        [pa.array(np.arange(len(pieces), dtype=np.int32)), pa.array(np.full(len(pieces), float(seen))), pa.array(pieces, pa.list_(pa.float32()))],
        names=["part", "seen", "x"])


def summed(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """Means of the pieces, weighted by their tokens.  Only one sum for each piece is held, however many tasks learned."""
    sums: dict[int, tuple[float, np.ndarray]] = {}
    for batch in batches:
        for part, seen, x in zip(batch["part"].to_pylist(), batch["seen"].to_pylist(), batch["x"]):
            before, total = sums.get(part, (0.0, 0.0))
            sums[part] = before + seen, total + seen * x.values.to_numpy().astype(float)
    for part, (seen, total) in sums.items():
        yield pa.RecordBatch.from_arrays(
            [pa.array([part], pa.int32()), pa.array([seen]), pa.array([(total / seen).astype(np.float32)], pa.list_(pa.float32()))], names=["part", "seen", "x"])


def unpacked(pieces: DataFrame) -> Weights | None:
    """The weights that the pieces make up; none if there are no pieces."""
    rows = pieces.toArrow().sort_by("part")
    if not len(rows):
        return None
    shapes = {k: v.shape for k, v in sorted(new_weights().items())}
    flat = rows["x"].combine_chunks().flatten().to_numpy()
    cuts = np.cumsum([int(np.prod(shape)) for shape in shapes.values()])[:-1]
    return {k: x.reshape(shape) for (k, shape), x in zip(shapes.items(), np.split(flat, cuts))}


def score_texts(documents: DataFrame, is_training, *, id_column: str = "doc_id", text_column: str = "text") -> DataFrame:
    """Log10-probabilities of whole texts: id, ``n_tokens``, ``n_known``, ``train_tokens``, ``base_score``, ``score``.

    ``is_training`` is a condition on the documents' columns.  ``base_score``
    comes from smoothed word counts alone, ``score`` from the network.  A null
    text is an empty one: its end mark alone.  Ids must be distinct; rows that
    repeat one share the sums of their rare words.
    """
    texts = documents.select(F.col(f"`{id_column}`").alias("id"), F.col(f"`{text_column}`").alias("text"),
                             F.coalesce(is_training, F.lit(False)).alias("train"))
    kind = texts.schema["id"].dataType.simpleString()
    counts = written(count_words(texts), "word-counts")
    total, distinct = counts.agg(F.coalesce(F.sum("n"), F.lit(0)), F.count("*")).first()
    head = counts.orderBy(F.desc("n"), "word").limit(HEAD).toArrow()
    words, often = head["word"].combine_chunks().cast(pa.large_string()), head["n"].to_numpy()
    inner = min(len(words), VOCABULARY - 1)
    # Share of a word among those behind the common entry, which also has room for one unknown word.
    outside = int(total - often[:inner].sum()) + (distinct - inner) + 1
    base = float(total + distinct + 1)

    def coded(own: pa.Array) -> tuple[np.ndarray, np.ndarray, pa.Array, np.ndarray]:
        codes, offsets, distinct_words = word_tokens(own)
        rank = pc.fill_null(pc.index_in(distinct_words, words), -1).to_numpy().astype(np.int64)
        return codes, offsets, distinct_words, rank

    def entries(codes: np.ndarray, rank: np.ndarray) -> np.ndarray:
        return np.where((rank >= 0) & (rank < inner), rank, VOCABULARY - 1)[codes]

    shares = np.zeros(VOCABULARY)
    shares[:inner], shares[-1] = often[:inner], outside
    ends = pc.index(words, pa.scalar("", words.type)).as_py()
    turns = min(10, max(1, START // int(often[ends]))) if ends >= 0 else 1  # a small table is gone through several times

    def begin(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights = new_weights(shares)
        for _, own in text_slices(batches, "text", SLICE):
            codes, offsets, _, rank = coded(own)
            for _ in range(turns):
                weights = train(weights, entries(codes, rank), offsets)
        yield packed(weights, 1)

    training = texts.where("train")
    chosen = training.select("id", F.xxhash64("id").alias("h")).orderBy("h", "id").limit(START)
    first = unpacked(training.join(F.broadcast(chosen), "id").repartition(1).sortWithinPartitions("h", "id", "text").select("text")
                     .mapInArrow(begin, PACKED))

    def learn(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        weights, seen = first, 0
        for _, own in text_slices(batches, "text", SLICE):
            codes, offsets, _, rank = coded(own)
            weights, seen = train(weights, entries(codes, rank), offsets, 0.01, 512), seen + len(codes)
        if seen:
            yield packed(weights, seen)

    learned = training.select("text").mapInArrow(learn, PACKED)
    weights = unpacked(learned.repartition("part").mapInArrow(summed, PACKED)) or first

    def score(batches: Iterable[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for rows, own in text_slices(batches, "text", 8 << 20):
            codes, offsets, distinct_words, rank = coded(own)
            n = np.append(often, 0)[rank]
            held, sizes = rank >= 0, np.diff(offsets)
            logs = np.where(held, np.log10(n + 1.0), 0.0)
            net = log_likelihoods(weights, entries(codes, rank), offsets) / np.log(10)
            hidden = (rank < 0) | (rank >= inner)
            net += segment_sums(np.where(hidden, logs - np.log10(outside), 0.0)[codes], offsets)
            plain = segment_sums(logs[codes], offsets) - sizes * np.log10(base)
            rare = np.flatnonzero(~held[codes])
            owner = np.repeat(np.arange(len(own)), sizes)[rare]
            lists = pa.LargeListArray.from_arrays(np.searchsorted(owner, np.arange(len(own) + 1)), distinct_words.take(pa.array(codes[rare])))
            yield pa.RecordBatch.from_arrays(
                [rows.column(0), pa.array(sizes.astype(np.int64)), pa.array(segment_sums(held.astype(np.int64)[codes], offsets)),
                 pa.array(plain), pa.array(net), lists.cast(pa.list_(pa.string()))], names=["id", "n_tokens", "n_held", "plain", "net", "rare"])

    scored = written(texts.select("id", "text").mapInArrow(
        score, f"id {kind}, n_tokens long, n_held long, plain double, net double, rare array<string>"), "scored-texts")
    tail = counts.where(F.col("n") <= (int(often[-1]) if len(often) else 0))
    rest = scored.select("id", F.explode("rare").alias("word")).join(tail, "word").groupBy("id").agg(
        F.count("*").alias("more"), F.sum(F.log10(F.col("n") + 1.0)).alias("logs"))
    joined = scored.drop("rare").join(rest, "id", "left").na.fill(0, ["more", "logs"])
    return joined.select(F.col("id").alias(id_column), "n_tokens", (F.col("n_held") + F.col("more")).alias("n_known"),
                         F.lit(int(total)).cast("long").alias("train_tokens"), (F.col("plain") + F.col("logs")).alias("base_score"),
                         (F.col("net") + F.col("logs")).alias("score"))
