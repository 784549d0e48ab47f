"""Toxicity scores from confirmed toxic examples plus unlabelled text.

Confirmed examples are few and never complete, so other text can't count as
clean.  The classifier minimises the non-negative positive-unlabelled risk
(Kiryo et al., 2017): the loss of unlabelled text as negatives, less the share
that toxic documents among it explain, and never below zero.
"""

import numpy as np
import pyarrow as pa
import xxhash
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import types as T

from folioscope.llm.tables import sized
from folioscope.session import stored

#: Maps bytes so that split() gives lower-case words of letters and digits.
FOLD = bytes(c + 32 if 65 <= c <= 90 else c if 48 <= c <= 57 or 97 <= c <= 122 or c > 127 else 32 for c in range(256))
#: Lifts word shares, which are small, to a range where learning is quick.
SCALE = 100.0


def _word(word: bytes) -> int:
    return xxhash.xxh3_64_intdigest(word) >> 1


@F.arrow_udf(T.StructType().add("words", T.ArrayType(T.LongType())).add("shares", T.ArrayType(T.DoubleType())))
def _word_shares(texts: pa.Array) -> pa.Array:
    """Each text's distinct words and their shares of all its words."""
    words, shares = [], []
    for text in texts:
        found, counts = np.unique(
            np.array([_word(w) for w in (text.as_py() or b"").translate(FOLD).split()], np.int64), return_counts=True)
        words.append(found)
        shares.append(counts / max(1, counts.sum()))
    return pa.StructArray.from_arrays(
        [pa.array(words, pa.list_(pa.int64())), pa.array(shares, pa.list_(pa.float64()))], ["words", "shares"])


def _sigmoid(x: np.ndarray) -> np.ndarray:
    return 1 / (1 + np.exp(-np.clip(x, -30, 30)))


class ToxicityModel:
    """Weights of known words.  A text's margin is ``bias`` plus the mean weight of all its words."""

    def __init__(self, weights: dict[int, float], bias: float):
        self.weights, self.bias = weights, bias

    def score(self, text: str | Column) -> Column:
        """The probability, from 0 to 1, that each whole text is toxic; NULL scores as an empty text."""
        weights, bias = self.weights, self.bias

        class Known(dict):
            """Words met so far; emptied now and then, so memory stays bounded."""

            def __missing__(self, word: bytes) -> float:
                if len(self) > 300_000:
                    self.clear()
                self[word] = found = weights.get(_word(word), 0.0)
                return found

        @F.arrow_udf("double")
        def scored(texts: pa.Array) -> pa.Array:
            known, margins = Known(), []
            for t in texts:
                words = (t.as_py() or b"").translate(FOLD).split()
                margins.append(bias + sum(map(known.__getitem__, words)) / max(1, len(words)))
            return pa.array(_sigmoid(np.array(margins, float)), pa.float64())

        return scored(F.col(text).cast("binary") if isinstance(text, str) else text.cast("binary"))


def fit_toxicity(documents: DataFrame, labels: DataFrame, doc_id: str = "doc_id", text: str = "text",
                 toxic: str = "toxic", max_toxic: int = 4_000, max_unlabelled: int = 10_000) -> ToxicityModel:
    """Learn from the rows of ``labels`` with ``toxic`` = 1 and from ``documents`` as unlabelled text.

    The fit takes at most ``max_toxic`` and ``max_unlabelled`` texts, chosen by
    a hash of their ids; scoring covers everything.  The class prior is the
    share of 1 among the known labels.  Rows with a NULL id or label are not
    used.  Without any confirmed toxic text the model scores every text 0.
    """
    known = labels.filter(F.col(toxic).isNotNull() & F.col(doc_id).isNotNull())
    prior = known.agg(F.avg((F.col(toxic) == 1).cast("double"))).first()[0] or 0.0

    def chosen(ids: DataFrame, kind: int, most: int) -> DataFrame:
        ids = ids.filter(F.col(doc_id).isNotNull()).select(F.col(doc_id).alias("id"))
        return ids.orderBy(F.xxhash64("id"), "id").limit(most).distinct().withColumn("kind", F.lit(kind))

    ids = chosen(known.filter(F.col(toxic) == 1), 1, max_toxic).unionByName(chosen(documents, 0, max_unlabelled))
    texts = documents.select(F.col(doc_id).alias("id"), F.col(text).cast("binary").alias("text"))
    rows = texts.join(F.broadcast(ids), "id").select("kind", F.monotonically_increasing_id().alias("row"), _word_shares(
        "text").alias("found"))
    rows = stored(rows, "toxicity-sample")
    n, n_toxic = rows.agg(F.count("kind"), F.coalesce(F.sum("kind"), F.lit(0))).first()
    if n_toxic in (0, n):
        return ToxicityModel({}, -30.0)
    words = rows.select("kind", "row", F.explode(F.arrays_zip("found.words", "found.shares")).alias("found")).select(
        "kind", "row", F.col("found.words").alias("word"), F.col("found.shares").alias("share"))
    # A word that only toxic texts use is 1 / prior times as frequent there as in unlabelled text, which
    # holds toxic texts as well.  Words with less than half of that, or met in few toxic texts, say little.
    inside, outside = F.sum("kind"), F.sum(1 - F.col("kind"))
    telling = words.groupBy("word").agg(inside.alias("inside"), outside.alias("outside")).filter(
        (F.col("inside") >= max(3, n_toxic // 100))
        & (F.col("inside") / n_toxic * 2 * prior >= F.col("outside") / (n - n_toxic)))
    used = words.join(sized(stored(telling.select("word"), "telling-words")), "word").toArrow()
    weights, bias = _minimise(*(used[c].to_numpy() for c in ("kind", "row", "word", "share")), n_toxic, n - n_toxic, prior)
    return ToxicityModel(weights, bias)


def _minimise(kind: np.ndarray, row: np.ndarray, word: np.ndarray, share: np.ndarray, n_toxic: int, n_unlabelled: int,
              prior: float, steps: int = 400, rate: float = 0.1) -> tuple[dict[int, float], float]:
    """Adam on the non-negative risk.

    ``kind, row, word, share`` are the telling words of the texts; texts without
    any are known by the numbers of texts of each kind.
    """
    _, first, row = np.unique(row, return_index=True, return_inverse=True)
    toxic = kind[first] == 1
    toxic = np.concatenate([toxic, np.ones(n_toxic - toxic.sum(), bool), np.zeros(n_unlabelled - (~toxic).sum(), bool)])
    names, column = np.unique(word, return_inverse=True)
    value = share * SCALE
    w, mean, square = (np.zeros(len(names) + 1) for _ in range(3))
    for step in range(1, steps + 1):
        g = np.bincount(row, value * w[column], len(toxic)) + w[-1]
        p, loss = _sigmoid(g), np.logaddexp(0, g)  # the logistic loss of a text taken as clean
        miss = np.where(toxic, -prior * (1 - p) / toxic.sum(), 0.0)
        alarm = np.where(toxic, -prior * p / toxic.sum(), p / (~toxic).sum())
        # Below zero the model has begun to learn single texts by heart: step back instead.
        back = miss + alarm if loss[~toxic].mean() >= prior * loss[toxic].mean() else -alarm
        grad = np.append(np.bincount(column, value * back[row], len(names)), back.sum()) + 1e-6 * w
        mean, square = 0.9 * mean + 0.1 * grad, 0.999 * square + 0.001 * grad ** 2
        w -= rate * mean / (1 - 0.9 ** step) / (np.sqrt(square / (1 - 0.999 ** step)) + 1e-9)
    return dict(zip(names.tolist(), (w[:-1] * SCALE).tolist())), float(w[-1])
