"""Language of a text: first its family, then the language within the family.

Both steps are one-versus-one linear support vector machines over hashed byte
three-grams. The second step only has to tell close relatives apart.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass
from itertools import combinations

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import arrow_udf

from streamhealth.llm.samples import labelled_sample
from streamhealth.llm.texts import ByteNgrams, blocks, small_batches, unit_rows

# Training documents of each language.
EXAMPLES_PER_LANGUAGE = 600
UNDETERMINED = "und"

# ISO 639-1 codes by language family; a code that is not listed is a family of its own.
FAMILIES = {
    "germanic": ("af", "da", "de", "en", "is", "nb", "nl", "nn", "no", "sv"),
    "romance": ("ca", "es", "fr", "gl", "it", "pt", "ro"),
    "slavic": ("be", "bg", "cs", "hr", "mk", "pl", "ru", "sk", "sl", "sr", "uk"),
    "baltic": ("lt", "lv"),
    "uralic": ("et", "fi", "hu"),
    "turkic": ("az", "kk", "tr", "uz"),
    "indo-aryan": ("bn", "gu", "hi", "mr", "ne", "pa", "ur"),
    "semitic": ("ar", "he", "mt"),
}


def family_of(language: str) -> str:
    return next((family for family, codes in FAMILIES.items() if language in codes), language)


def fit_svm(x: np.ndarray, y: np.ndarray, cost: float = 10.0, passes: int = 15) -> np.ndarray:
    """Weights of a linear support vector machine, by dual coordinate descent; ``y`` is -1 or 1."""
    squares = np.maximum((x * x).sum(axis=1), 1e-9)
    duals, weights = np.zeros(len(x)), np.zeros(x.shape[1], dtype=np.float32)
    order = np.random.default_rng(11)
    for _ in range(passes):
        for i in order.permutation(len(x)):
            slack = y[i] * float(weights @ x[i]) - 1
            dual = min(max(duals[i] - slack / squares[i], 0.0), cost)
            if dual != duals[i]:
                weights += np.float32((dual - duals[i]) * y[i]) * x[i]
                duals[i] = dual
    return weights


@dataclass
class OneVersusOne:
    """A linear machine for each pair of classes; the class that wins most pairs is chosen."""

    classes: list[str]
    weights: np.ndarray

    @classmethod
    def fit(cls, x: np.ndarray, names: np.ndarray) -> OneVersusOne:
        classes = sorted(set(names))
        machines = [
            fit_svm(x[rows := np.isin(names, (a, b))], np.where(names[rows] == a, 1.0, -1.0))
            for a, b in combinations(classes, 2)
        ]
        return cls(classes, np.array(machines, dtype=np.float32).reshape(-1, x.shape[1]))

    def predict(self, x: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
        """Index of the class of each row, and a certainty from 0 to 1."""
        n, margins = len(self.classes), x @ self.weights.T
        wins, closest = np.zeros((len(x), n)), np.full((len(x), n), np.inf)
        for k, (a, b) in enumerate(combinations(range(n), 2)):
            for one, margin in ((a, margins[:, k]), (b, -margins[:, k])):
                wins[:, one] += (margin > 0) + np.tanh(margin) / (4 * n)
                closest[:, one] = np.minimum(closest[:, one], margin)
        best = wins.argmax(axis=1)
        return best, 1 / (1 + np.exp(-4 * closest[np.arange(len(x)), best]))


@dataclass
class LanguageModel:
    ngrams: ByteNgrams
    families: OneVersusOne
    members: dict[str, OneVersusOne]

    def predict(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        x = features(self.ngrams, texts)
        family, certainty = self.families.predict(x)
        language = np.full(len(x), UNDETERMINED, dtype=object)
        for i, name in enumerate(self.families.classes):
            rows = np.flatnonzero(family == i)
            if len(rows):
                within = self.members[name]
                best, sure = within.predict(x[rows])
                language[rows] = np.array(within.classes, dtype=object)[best]
                certainty[rows] *= sure
        return language, certainty


def features(ngrams: ByteNgrams, texts: pa.Array) -> np.ndarray:
    """Square roots of the n-gram counts at length one, and a constant."""
    x = unit_rows(np.sqrt(ngrams.counts(texts)))
    return np.hstack([x, np.full((len(x), 1), 0.1, np.float32)])


def fit_languages(known: DataFrame, examples_per_language: int = EXAMPLES_PER_LANGUAGE) -> LanguageModel:
    """Fit on ``known`` (``id, text, lang``); rows with a null text or language are left out.

    At most ``examples_per_language`` texts of each language are used, chosen by a hash.
    With no row left to learn from, every text is ``und``.
    """
    small_batches(known.sparkSession)
    ngrams = ByteNgrams(fold_case=True)
    languages = known.select("id", F.col("lang").alias("label"))
    chosen = labelled_sample(known.select("id", "text"), languages, examples_per_language)

    def counted(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for start in range(0, batch.num_rows, 256):
                part = batch.slice(start, 256)
                rows = features(ngrams, part.column("text")).astype(np.float16)
                yield pa.RecordBatch.from_arrays(
                    [part.column("label"), pa.array([r.tobytes() for r in rows], pa.binary())],
                    names=["lang", "x"],
                )

    rows = chosen.where("text is not null").mapInArrow(counted, "lang string, x binary").collect()
    if not rows:
        return LanguageModel(ngrams, OneVersusOne([], np.zeros((0, 0), np.float32)), {})
    rows.sort()
    names = np.array([r["lang"] for r in rows], dtype=object)
    x = np.frombuffer(b"".join(r["x"] for r in rows), np.float16).reshape(len(rows), -1).astype(np.float32)
    kin = np.array([family_of(name) for name in names], dtype=object)
    members = {family: OneVersusOne.fit(x[kin == family], names[kin == family]) for family in set(kin)}
    return LanguageModel(ngrams, OneVersusOne.fit(x, kin), members)


def language(text: Column, model: LanguageModel) -> Column:
    """Struct of ``lang`` and ``score`` for each text.

    A null text and one without any letter are ``und`` with score 0, and so is
    any text if the model has learned no language.
    """
    nothing = F.struct(F.lit(UNDETERMINED).alias("lang"), F.lit(0.0).alias("score"))
    if not model.members:
        return nothing
    kind = pa.struct([("lang", pa.string()), ("score", pa.float64())])

    def predict(batches: Iterator[pa.Array]) -> Iterator[pa.Array]:
        for texts in batches:
            parts = [model.predict(block) for block in blocks(texts)]
            names = [name for names, _ in parts for name in names]
            scores = [float(s) for _, scores in parts for s in scores]
            yield pa.StructArray.from_arrays(
                [pa.array(names, pa.string()), pa.array(scores, pa.float64())], fields=list(kind)
            )

    found = arrow_udf(predict, "lang string, score double")(text)
    return F.when(F.coalesce(text.rlike(r"\p{L}"), F.lit(False)), found).otherwise(nothing)
