"""Toxicity scores by a bidirectional gated recurrent network with attention pooling.

The network reads windows of ``WINDOW`` words that overlap by half. A word's input has two halves: an
embedding of the word itself, and the sum of embeddings of the five-byte character runs in it. The
vocabularies of both hold what parts toxic from other labelled documents; anything else is silent.
Attention pools the states of both directions, and a document scores as its most toxic window.

The network is trained in numpy on the driver, on a bounded sample of labelled documents, each
represented by its most telling window. Scoring runs on Spark over all windows of all documents.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from safra.llm.labelled import held_out, sample_by_class
from safra.llm.tables import stored
from safra.llm.text_arrays import ALPHANUMERIC, PIECE, text_buffer, word_hashes

WINDOW = 32
STEP = WINDOW // 2
#: Labelled documents to learn from, of each label.
LABELLED_PER_CLASS = 4000
VOCABULARY = 4096
#: Labelled documents that must hold a word or character run before it counts.
LEAST_DOCUMENTS = 4
HALF, STATES = 4, 8
_U = np.uint64
_CHARACTERS = np.where(ALPHANUMERIC > 0, np.arange(256), 32).astype(np.uint8)
_CHARACTERS[65:91] += 32
#: Marks the features that are words; character runs fit into 40 bits.
WORD = _U(1 << 63)
_SLOTS = 20


class Vocabulary:
    """Finds known 64-bit features in long arrays; a table of slots rules out most others first."""

    def __init__(self, features: np.ndarray):
        self.features = np.sort(features.astype(_U))
        self.slots = np.zeros(1 << _SLOTS, bool)
        self.slots[self._slot(self.features)] = True

    @staticmethod
    def _slot(x: np.ndarray) -> np.ndarray:
        return (x * _U(0x9E3779B97F4A7C15) >> _U(64 - _SLOTS)).astype(np.intp)

    def find(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Places in ``x`` that hold a known feature, and the feature's number."""
        at = np.flatnonzero(self.slots[self._slot(x)])
        number = np.minimum(np.searchsorted(self.features, x[at]), len(self.features) - 1)
        known = self.features[number] == x[at] if len(self.features) else np.zeros(0, bool)
        return at[known], number[known]


def _spaced(column: pa.Array) -> pa.Array:
    """Each text after a space, so that no character run reaches from one text into the next."""
    space, nothing = (pa.scalar(x, pa.large_string()) for x in (" ", ""))
    return pc.binary_join_element_wise(space, pc.fill_null(column.cast(pa.large_string()), ""), nothing)


def character_runs(data: np.ndarray) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
    """Five-byte runs inside words, by stretches: offset, places in the stretch, and features.

    The first byte may be the space before the word.
    """
    for begin in range(0, max(0, len(data) - 4), PIECE):
        part = _CHARACTERS[data[begin:begin + PIECE + 4]]
        n = len(part) - 4
        run = np.zeros(n, _U)
        for j in range(5):
            run <<= _U(8)
            run |= part[j:j + n]
        space = part == 32
        at = np.flatnonzero(~(space[1:n + 1] | space[2:n + 2] | space[3:n + 3] | space[4:n + 4]))
        yield begin, at, run[at]


def features_found(column: pa.Array, vocabulary: Vocabulary) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Known features of a column of texts: word numbers, feature numbers, each text's bounds of words."""
    spaced = _spaced(column)
    hashes, bounds, data, starts, _ = word_hashes(spaced, ALPHANUMERIC, with_places=True)
    word, feature = vocabulary.find(hashes | WORD)
    words, found = [word], [feature]
    for begin, at, runs in character_runs(data):
        place, number = vocabulary.find(runs)
        words.append(np.searchsorted(starts, at[place] + begin + 1, "right") - 1)
        found.append(number)
    return np.concatenate(words), np.concatenate(found), bounds


def windows_with(words: np.ndarray, features: np.ndarray, bounds: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray, np.ndarray]:
    """Where the features lie in the overlapping windows: window, place and feature number, and each text's bounds of windows.

    Every word lies in two windows but near the ends; a text of up to ``WINDOW`` words has one.
    """
    counts = np.maximum(0, -((WINDOW - np.diff(bounds)) // STEP)) + 1
    first = np.concatenate(([0], np.cumsum(counts)))
    text = np.searchsorted(bounds, words, "right") - 1
    word = words - bounds[text]
    found = []
    for back in (0, 1):
        window = word // STEP - back
        good = (window >= 0) & (window < counts[text])
        found.append((first[text[good]] + window[good], (word - window * STEP)[good], features[good]))
    return *(np.concatenate(x) for x in zip(*found, strict=True)), first


@dataclass
class Network:
    """Weights by name. ``table`` embeds features: words fill its first half, character runs the second."""

    weights: dict[str, np.ndarray]

    @classmethod
    def fresh(cls, evidence: np.ndarray, is_word: np.ndarray) -> Network:
        """A new network whose embeddings start from each feature's log-odds."""
        rng = np.random.default_rng(7)
        normal = lambda *shape: rng.normal(0, 1 / np.sqrt(shape[0]), shape)
        table = rng.normal(0, 0.1, (len(evidence), 2 * HALF))
        table[:, 0] = table[:, HALF] = evidence / 2
        table[is_word, HALF:] = 0
        table[~is_word, :HALF] = 0
        w = {"table": table, "out": normal(2 * STATES), "bias": np.array(-2.0), "attend": normal(2 * STATES)}
        for side in "fb":
            w |= {f"x{side}": normal(2 * HALF, 3 * STATES), f"h{side}": normal(STATES, 3 * STATES), f"c{side}": np.zeros(3 * STATES)}
        return cls({k: v.astype(np.float32) for k, v in w.items()})

    def inputs(self, n: int, place: np.ndarray, window: np.ndarray, feature: np.ndarray) -> np.ndarray:
        """Word inputs (place, window, dimension) from the features found."""
        x = np.zeros((WINDOW, n, 2 * HALF), np.float32)
        np.add.at(x, (place, window), self.weights["table"][feature])
        return x

    def _run(self, x: np.ndarray, side: str) -> tuple[np.ndarray, list]:
        w, h, memory = self.weights, np.zeros((x.shape[1], STATES), np.float32), []
        states = np.empty((len(x), x.shape[1], STATES), np.float32)
        through = x @ w[f"x{side}"] + w[f"c{side}"]
        for t in range(len(x)) if side == "f" else reversed(range(len(x))):
            back = h @ w[f"h{side}"]
            gates = 1 / (1 + np.exp(-(through[t, :, :2 * STATES] + back[:, :2 * STATES])))
            update, reset = gates[:, :STATES], gates[:, STATES:]
            new = np.tanh(through[t, :, 2 * STATES:] + reset * back[:, 2 * STATES:])
            memory.append((t, h, update, reset, new, back[:, 2 * STATES:]))
            h = states[t] = (1 - update) * new + update * h
        return states, memory

    def forward(self, x: np.ndarray) -> tuple[np.ndarray, tuple]:
        """The logit of each window, and what ``backward`` needs."""
        (ahead, m1), (behind, m2) = self._run(x, "f"), self._run(x, "b")
        states = np.concatenate((ahead, behind), axis=2)
        attention = states @ self.weights["attend"]
        attention = np.exp(attention - attention.max(axis=0))
        attention /= attention.sum(axis=0)
        pooled = np.einsum("tb,tbh->bh", attention, states)
        return pooled @ self.weights["out"] + self.weights["bias"], (x, states, attention, pooled, m1, m2)

    def backward(self, error: np.ndarray, kept: tuple) -> tuple[dict[str, np.ndarray], np.ndarray]:
        """Gradients of all weights but the table, and of the inputs, for the given gradients of the logits."""
        x, states, attention, pooled, m1, m2 = kept
        w = self.weights
        g = {"out": pooled.T @ error, "bias": error.sum()}
        d_pooled = error[:, None] * w["out"]
        d_attention = np.einsum("bh,tbh->tb", d_pooled, states)
        d_score = attention * (d_attention - (attention * d_attention).sum(axis=0))
        g["attend"] = np.einsum("tb,tbh->h", d_score, states)
        d_states = attention[:, :, None] * d_pooled + d_score[:, :, None] * w["attend"]
        dx = np.zeros_like(x)
        for side, memory, own in (("f", m1, d_states[:, :, :STATES]), ("b", m2, d_states[:, :, STATES:])):
            dh = np.zeros_like(own[0])
            gx, gh, gc = np.zeros_like(w[f"x{side}"]), np.zeros_like(w[f"h{side}"]), np.zeros_like(w[f"c{side}"])
            for t, before, update, reset, new, back in reversed(memory):
                dh = dh + own[t]
                d_new = dh * (1 - update) * (1 - new * new)
                d_through = np.concatenate((dh * (before - new) * update * (1 - update), d_new * back * reset * (1 - reset), d_new), axis=1)
                d_back = np.concatenate((d_through[:, :2 * STATES], d_new * reset), axis=1)
                gx += x[t].T @ d_through
                gh += before.T @ d_back
                gc += d_through.sum(axis=0)
                dx[t] += d_through @ w[f"x{side}"].T
                dh = dh * update + d_back @ w[f"h{side}"].T
            g |= {f"x{side}": gx, f"h{side}": gh, f"c{side}": gc}
        return g, dx


def train(network: Network, windows: list[tuple[np.ndarray, np.ndarray]], labels: np.ndarray, is_word: np.ndarray,
          passes: int = 12, size: int = 256, rate: float = 0.02) -> None:
    """Fit the network in place with Adam; a window is its features' places and numbers."""
    moments = {k: [np.zeros_like(v), np.zeros_like(v)] for k, v in network.weights.items()}
    rng, step = np.random.default_rng(7), 0
    weight = np.where(labels == 1, 0.5 / max(1, labels.sum()), 0.5 / max(1, (labels == 0).sum())) * len(labels)
    for _ in range(passes):
        order = rng.permutation(len(windows))
        for at in range(0, len(order), size):
            rows = order[at:at + size]
            place, feature = (np.concatenate([windows[i][j] for i in rows]).astype(np.intp) for j in (0, 1))
            window = np.repeat(np.arange(len(rows)), [len(windows[i][0]) for i in rows])
            logits, kept = network.forward(network.inputs(len(rows), place, window, feature))
            error = ((1 / (1 + np.exp(-logits)) - labels[rows]) * weight[rows] / len(rows)).astype(np.float32)
            g, dx = network.backward(error, kept)
            g["table"] = np.zeros_like(network.weights["table"])
            np.add.at(g["table"], feature, dx[place, window])
            g["table"][is_word, HALF:] = 0
            g["table"][~is_word, :HALF] = 0
            step += 1
            for k, (m, v) in moments.items():
                m += 0.1 * (g[k] - m)
                v += 0.01 * (g[k] ** 2 - v)
                network.weights[k] -= (rate * (m / (1 - 0.9 ** step)) / (np.sqrt(v / (1 - 0.99 ** step)) + 1e-8)).astype(np.float32)


def _feature_counts(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    """In how many toxic and other texts of the batch each word and character run occurs."""
    for batch in batches:
        found, toxic = [], np.asarray(batch.column(1)) == 1
        for i in range(batch.num_rows):
            spaced = _spaced(batch.column(0).slice(i, 1))
            words, _ = word_hashes(spaced, ALPHANUMERIC)
            found.append(np.unique(np.concatenate([words | WORD, *(runs for *_, runs in character_runs(text_buffer(spaced)[0]))])))
        each, inverse = np.unique(np.concatenate(found), return_inverse=True)
        n = np.bincount(inverse)
        n_toxic = np.bincount(inverse, weights=np.repeat(toxic, [len(f) for f in found])).astype(np.int64)
        yield pa.RecordBatch.from_arrays([pa.array(each.view(np.int64)), pa.array(n), pa.array(n_toxic)], names=["feature", "n", "n_toxic"])


def most_telling_windows(evidence: np.ndarray, vocabulary: Vocabulary):
    """Maps labelled texts to the features of the window with the most evidence for toxicity."""
    def choose(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            window, place, feature, first = windows_with(*features_found(batch.column(0), vocabulary))
            sums = np.bincount(window, weights=evidence[feature], minlength=first[-1])
            best = [a + int(np.argmax(sums[a:b])) for a, b in zip(first[:-1], first[1:], strict=True)]
            own = [np.flatnonzero(window == w) for w in best]
            yield pa.RecordBatch.from_arrays([batch.column(1), *(pa.array([x[at].astype(np.int16).tobytes() for at in own], pa.binary()) for x in (place, feature))],
                                             names=["toxic", "places", "features"])
    return choose


def text_logits(column: pa.Array, network: Network, vocabulary: Vocabulary, size: int = 2048) -> np.ndarray:
    """The highest logit of each text's windows. Windows without a known feature are all alike and share one run."""
    window, place, feature, first = windows_with(*features_found(column, vocabulary))
    silent = float(network.forward(np.zeros((WINDOW, 1, 2 * HALF), np.float32))[0][0])
    telling, number = np.unique(window, return_inverse=True)
    text = np.searchsorted(first, telling, "right") - 1
    best = np.where(np.bincount(text, minlength=len(first) - 1) < np.diff(first), silent, -np.inf)
    order = np.argsort(number, kind="stable")
    cuts = np.searchsorted(number[order], np.arange(0, len(telling) + size, size))
    for at, a, b in zip(range(0, len(telling), size), cuts[:-1], cuts[1:], strict=False):
        rows = order[a:b]
        n = min(size, len(telling) - at)
        logits, _ = network.forward(network.inputs(n, place[rows], number[rows] - at, feature[rows]))
        np.maximum.at(best, text[at:at + n], logits)
    return best


def _cut(logits: np.ndarray, toxic: np.ndarray, share: float) -> float:
    """The logit with the fewest errors when ``share`` of all texts are toxic."""
    order = np.argsort(-logits)
    gain = np.where(toxic[order], share / max(1, toxic.sum()), -(1 - share) / max(1, (~toxic).sum()))
    i = int(np.argmax(np.concatenate(([0.0], np.cumsum(gain)))))
    around = np.concatenate(([logits.max() + 2], logits[order], [logits.min() - 2]))
    return float(around[i:i + 2].mean())


def learn(texts: DataFrame, labels: DataFrame, per_class: int) -> tuple[Network, Vocabulary, float] | None:
    """Network, vocabulary and the logit that counts as even odds; None without documents of both labels."""
    counts = {r.toxic: r["count"] for r in labels.groupBy("toxic").count().collect()}
    if len(counts) < 2:
        return None
    chosen = sample_by_class(labels, "doc_id", "toxic", per_class)
    known = stored(texts.join(F.broadcast(chosen), "doc_id").select("text", "toxic", (F.pmod(F.xxhash64("doc_id", F.lit(1)), F.lit(5)) == 0).alias("left_out")), "labelled")
    trained = known.where("not left_out").select("text", "toxic")
    share = trained.agg(F.avg("toxic")).first()[0]
    if not share or share == 1:
        return None
    spread = F.sqrt(F.col("n") * share * (1 - share))
    found = trained.mapInArrow(_feature_counts, "feature bigint, n bigint, n_toxic bigint").groupBy("feature").agg(F.sum("n").alias("n"), F.sum("n_toxic").alias("n_toxic")) \
        .where(F.col("n") >= LEAST_DOCUMENTS).withColumn("z", (F.col("n_toxic") - F.col("n") * share) / spread) \
        .where("abs(z) >= 4").orderBy(F.desc(F.abs("z")), "feature").limit(VOCABULARY).toPandas()
    features = found.feature.to_numpy().view(np.uint64)
    order = np.argsort(features)
    n, n_toxic = (found[c].to_numpy()[order] for c in ("n", "n_toxic"))
    evidence = np.log((n_toxic + share) / (n - n_toxic + 1 - share)) - np.log(share / (1 - share))
    vocabulary, is_word = Vocabulary(features), np.sort(features) >= WORD
    windows = trained.mapInArrow(most_telling_windows(evidence, vocabulary), "toxic int, places binary, features binary").toPandas() \
        .sort_values(["toxic", "features", "places"])
    network = Network.fresh(evidence, is_word)
    train(network, [tuple(np.frombuffer(x, np.int16) for x in pair) for pair in zip(windows.places, windows.features, strict=True)],
          windows.toxic.to_numpy(), is_word)

    def judge(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            yield pa.RecordBatch.from_arrays([batch.column(1), pa.array(text_logits(batch.column(0), network, vocabulary))], names=["toxic", "logit"])

    tested = known.where("left_out").select("text", "toxic").mapInArrow(judge, "toxic int, logit double").toPandas()
    if tested.toxic.nunique() < 2:
        return network, vocabulary, 0.0
    return network, vocabulary, _cut(tested.logit.to_numpy(), tested.toxic.to_numpy() == 1, counts.get(1, 0) / sum(counts.values()))


def score_toxicity(docs: DataFrame, labels: DataFrame, id_col: str = "doc_id", text_col: str = "text", label_col: str = "toxic",
                   per_class: int = LABELLED_PER_CLASS) -> DataFrame:
    """One row per document: ``doc_id``; ``held_out``; ``score``, from 0 to 1 and higher for toxic texts; ``predicted``, 1 from 0.5.

    Learns from about ``per_class`` documents of each label among those that are not held out (see ``labelled``).
    Without documents of both labels, all score 0.

    Null and empty texts are one window without known words and score as such. Null labels are ignored; of several
    labels for a document the highest counts. A null id gives a null ``held_out``. Repeated rows score alike. Other
    columns are ignored. Long texts are read whole.
    """
    texts = docs.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(text_col).cast("string").alias("text"))
    own = labels.select(F.col(id_col).cast("bigint").alias("doc_id"), F.col(label_col).cast("int").alias("toxic")) \
        .where(~held_out() & F.col("toxic").isin(0, 1)).groupBy("doc_id").agg(F.max("toxic").alias("toxic"))
    model = docs.sparkSession.sparkContext.broadcast(learn(texts, own, per_class))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for at in range(0, batch.num_rows, 1024):
                part = batch.slice(at, 1024)
                scores = np.zeros(part.num_rows)
                if model.value:
                    network, vocabulary, cut = model.value
                    scores = 1 / (1 + np.exp(cut - text_logits(part.column(2), network, vocabulary)))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), pa.array(scores), pa.array((scores >= 0.5).astype(np.int32))],
                                                 names=["doc_id", "held_out", "score", "predicted"])

    return texts.select("doc_id", held_out().alias("held_out"), "text").mapInArrow(score, "doc_id bigint, held_out boolean, score double, predicted int")
