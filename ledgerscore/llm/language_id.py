"""Language identification by the nearest centroid of character n-gram vectors.

A text becomes a vector of hashed character n-grams (one to three characters), weighted by
inverse document frequency and scaled to length one. Each language has several centroids, found
by clustering its training vectors, and a text takes the language of the centroid with the
highest cosine. A text that is farther from it than nearly all training texts is marked as
rejected: it is likely in none of the languages.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

DIMENSIONS = 4096
UNDETERMINED = "und"


def ngram_counts(text: str) -> np.ndarray:
    """Counts of hashed character n-grams; signs and digits of ASCII count as white space."""
    codes = np.frombuffer(text.lower().encode("utf-32-le"), np.uint32)
    codes = np.where((codes < 128) & ((codes < 97) | (codes > 122)), np.uint32(32), codes)
    codes = np.concatenate(([np.uint32(32)], codes, [np.uint32(32)]))
    one = codes * np.uint32(2654435761)
    two = (one[:-1] ^ (codes[1:] << np.uint32(7))) * np.uint32(2246822519)
    three = (two[:-1] ^ (codes[2:] << np.uint32(13))) * np.uint32(3266489917)
    return sum(np.bincount(h >> np.uint32(20), minlength=DIMENSIONS) for h in (one, two, three))


def text_counts(text: str) -> np.ndarray:
    """N-gram counts of a whole text, summed over slices so that a long text needs little memory."""
    step = 1 << 18
    return sum((ngram_counts(text[i:i + step]) for i in range(0, len(text), step)), np.zeros(DIMENSIONS, np.int64))


@dataclass
class LanguageModel:
    """Inverse document frequencies and centroids, with a language and a least cosine for each."""

    idf: np.ndarray
    centroids: np.ndarray
    languages: list[str]
    least: np.ndarray

    def vectors(self, counts: np.ndarray) -> np.ndarray:
        return _unit(np.log1p(counts) * self.idf)

    def predict(self, texts: list[str | None]) -> pd.DataFrame:
        known = [i for i, t in enumerate(texts) if any(map(str.isalpha, t or ""))]
        out = pd.DataFrame({"lang": [UNDETERMINED] * len(texts), "score": 0.0, "rejected": True})
        for at in range(0, len(known), 512):
            part = known[at:at + 512]
            cosines = self.vectors(np.stack([text_counts(texts[i]) for i in part])) @ self.centroids.T
            best = cosines.argmax(axis=1)
            top = cosines[np.arange(len(part)), best]
            out.loc[part, "lang"] = [self.languages[b] for b in best]
            out.loc[part, "score"] = np.clip(top, 0, 1).astype(float)
            out.loc[part, "rejected"] = top < self.least[best]
        return out


def _unit(rows: np.ndarray) -> np.ndarray:
    return (rows / np.maximum(np.linalg.norm(rows, axis=1, keepdims=True), 1e-12)).astype(np.float32)


def _centroids(rows: np.ndarray, k: int, rounds: int = 15) -> np.ndarray:
    """Spherical k-means; each start is the row farthest from those before it."""
    starts = [_unit(rows.mean(axis=0, keepdims=True))[0]]
    for _ in range(min(k, len(rows)) - 1):
        starts.append(rows[(rows @ np.stack(starts).T).max(axis=1).argmin()])
    centres = np.stack(starts)
    for _ in range(rounds):
        nearest = (rows @ centres.T).argmax(axis=1)
        centres = np.stack([_unit(rows[nearest == c].sum(axis=0, keepdims=True))[0] if (nearest == c).any() else centres[c] for c in range(len(centres))])
    return centres


def fit_language_model(labelled: DataFrame, key: str = "doc_id", text: str = "text", lang: str = "lang",
                       rows_per_language: int = 1000, centroids: int = 4, rejected: float = 0.005) -> LanguageModel:
    """Fit the model on about `rows_per_language` rows of each language, chosen by a hash of the key.

    Rows without a language or a letter in the text teach nothing. `rejected` is the share of
    training texts that may lie beyond a centroid's rejection distance. Without any labelled row
    the fit fails with a ValueError.
    """
    usable = labelled.where(F.col(lang).isNotNull() & F.col(text).rlike(r"\p{L}")).select(key, text, lang)
    share = usable.groupBy(lang).agg((F.lit(float(rows_per_language)) / F.count("*")).alias("share"))
    draw = F.pmod(F.xxhash64(F.col(key), F.lit("language model")), F.lit(1_000_000)) / 1e6

    @F.pandas_udf("binary")
    def packed(texts: pd.Series) -> pd.Series:
        return pd.Series([np.minimum(text_counts(t), 65535).astype(np.uint16).tobytes() for t in texts])

    sample = usable.join(F.broadcast(share), lang).where(draw < F.col("share")).select(lang, packed(text).alias("counts")).collect()
    if not sample:
        raise ValueError("there are no labelled texts to learn languages from")
    sample.sort(key=lambda r: (r[0], bytes(r[1])))
    counts, names = np.stack([np.frombuffer(r[1], np.uint16) for r in sample]), np.array([r[0] for r in sample])
    model = LanguageModel(np.log((1 + len(counts)) / (1 + (counts > 0).sum(axis=0))) + 1, np.zeros(0), [], np.zeros(0))
    rows, centres, least = model.vectors(counts), [], []
    for name in sorted(set(names)):
        own = rows[names == name]
        found = _centroids(own, centroids)
        centres.append(found)
        model.languages += [str(name)] * len(found)
        least += [np.quantile((own @ found.T).max(axis=1), rejected)] * len(found)
    model.centroids, model.least = np.concatenate(centres), np.array(least)
    return model


def predict_language(docs: DataFrame, model: LanguageModel, text: str = "text") -> DataFrame:
    """Add `language`: a struct of `lang`, `score` (cosine, 0 to 1) and `rejected`.

    A null text, or one without a letter, is `und` with score 0 and counts as rejected. The model
    is a fixed number of centroids of fixed length, sent along to the tasks.
    """
    sent = docs.sparkSession.sparkContext.broadcast(model)

    @F.pandas_udf("lang string, score double, rejected boolean")
    def language(texts: pd.Series) -> pd.DataFrame:
        return sent.value.predict(list(texts))

    return docs.withColumn("language", language(text))
