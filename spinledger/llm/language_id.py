"""Language identification with one interpolated Kneser-Ney character model per language.

Spark counts the character n-grams of all training texts. Each language's smoothed model (Chen and
Goodman, 1998) is stored as sorted arrays of n-gram hashes. The predicted language is the one with
the lowest per-character cross-entropy. A 10% holdout is used to calibrate the confidence score and
the threshold for rejecting unknown languages; the final models are trained on all texts.
"""

from collections.abc import Iterator
from dataclasses import dataclass, replace

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    arrow_udf,
    col,
    count_if,
    desc,
    expr,
    lit,
    percentile_approx,
    pmod,
    shiftright,
    xxhash64,
)

from spinledger.llm.text import Ragged, to_code_points, iter_chunks, lookup_sorted
from spinledger.operators.lookups import join_lookups
from spinledger.session import materialize

UNDETERMINED = "und"

# An n-gram's hash is its characters bit-packed into one integer, each folded to 15 bits.
ORDER, SYMBOL_BITS = 4, 15

# Beyond this length, variance in cross-entropy comes from topic rather than sampling noise.
MAX_EFFECTIVE_LENGTH = 1000

MIN_CALIBRATION_TEXTS = 30
CHUNK_BYTES = 2 * 2**20
SHARPNESS_GRID = tuple(2.0 ** (step / 2) for step in range(-8, 5))


def _extract_ngrams(texts: pa.Array) -> tuple[Ragged, np.ndarray]:
    """Return an n-gram index for each letter and word end, and the distinct hashes they index."""
    code_points = to_code_points(texts, str.isalpha)
    folded = code_points.values ^ (code_points.values >> SYMBOL_BITS) * 0x2F5B
    symbols = (folded & (2**SYMBOL_BITS - 1)).astype(np.int64)
    hashes = symbols.copy()
    for lag in range(1, ORDER):
        hashes[lag:] |= symbols[:-lag] << (lag * SYMBOL_BITS)
    starts = code_points.offsets[:-1]
    for order in range(2, ORDER):
        hashes[starts[code_points.sizes >= order] + order - 1] &= (
            2 ** (order * SYMBOL_BITS) - 1
        )
    indices, unique_ngrams = pd.factorize(np.delete(hashes, starts))
    return Ragged.from_sizes(indices, code_points.sizes - 1), unique_ngrams


def _estimate_discount(n_singletons: int, n_doubletons: int) -> float:
    return np.clip(n_singletons / max(n_singletons + 2 * n_doubletons, 1), 0.1, 0.9)


@dataclass(frozen=True)
class _Level:
    """Discounted n-gram probabilities and context backoff weights for one n-gram order.

    The last element of both value arrays is the default for unseen hashes.
    """

    ngrams: np.ndarray
    shares: np.ndarray
    contexts: np.ndarray
    backoffs: np.ndarray

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> "_Level":
        contexts, context_ids = np.unique(ngrams >> SYMBOL_BITS, return_inverse=True)
        discount = _estimate_discount(np.sum(counts == 1), np.sum(counts == 2))
        return cls.from_totals(
            ngrams, counts, contexts, np.bincount(context_ids, counts), discount
        )

    @classmethod
    def from_totals(
        cls,
        ngrams: np.ndarray,
        counts: np.ndarray,
        contexts: np.ndarray,
        totals: np.ndarray,
        discount: float,
    ) -> "_Level":
        """Build a level, using each context's leftover probability mass as its backoff weight."""
        context_ids = np.searchsorted(contexts, ngrams >> SYMBOL_BITS)
        probs = np.append((counts - discount) / totals[context_ids], 0)
        discounted_totals = np.bincount(context_ids, counts - discount, len(contexts))
        backoffs = np.append((totals - discounted_totals) / totals, 1)
        return cls(
            ngrams, probs.astype(np.float32), contexts, backoffs.astype(np.float32)
        )


@dataclass(frozen=True)
class KneserNey:
    """Character n-gram model for one language, with levels ordered from unigrams up."""

    levels: tuple[_Level, ...]

    @classmethod
    def from_counts(cls, ngrams: np.ndarray, counts: np.ndarray) -> "KneserNey":
        """Build a model from highest-order counts. Lower orders use continuation counts."""
        sort_indices = np.argsort(ngrams)
        return cls.from_highest(
            _Level.from_counts(ngrams[sort_indices], counts[sort_indices])
        )

    @classmethod
    def from_highest(cls, *top_levels: _Level) -> "KneserNey":
        """Derive the remaining orders from the lowest given level, which must be unpruned."""
        levels = list(top_levels)
        for order in range(ORDER - len(levels), 0, -1):
            suffixes = levels[0].ngrams % 2 ** (order * SYMBOL_BITS)
            levels.insert(
                0, _Level.from_counts(*np.unique(suffixes, return_counts=True))
            )
        return cls(tuple(levels))

    def probabilities(self, ngrams: np.ndarray) -> np.ndarray:
        """Return the probability of each n-gram's last character given its context."""
        probs = np.full(len(ngrams), 2.0**-SYMBOL_BITS)
        for order, level in enumerate(self.levels, 1):
            suffixes = ngrams & (2 ** (order * SYMBOL_BITS) - 1)
            probs *= level.backoffs[
                lookup_sorted(level.contexts, suffixes >> SYMBOL_BITS)
            ]
            probs += level.shares[lookup_sorted(level.ngrams, suffixes)]
        return probs


@dataclass(frozen=True)
class LanguageIdentifier:
    """Models and calibration parameters for ``languages``, in alphabetical order.

    A text is rejected if its cross-entropy exceeds the predicted language's ``typical`` value by
    more than that language's ``tolerance``, in standard errors for the text's length.
    """

    languages: tuple[str, ...]
    models: tuple[KneserNey, ...]
    typical: np.ndarray
    tolerance: np.ndarray
    sharpness: float = 1.0

    def cross_entropies(self, texts: pa.Array) -> tuple[np.ndarray, np.ndarray]:
        """Return bits per character for each text and language, and each text's character count."""
        bits = np.zeros((len(texts), len(self.models)))
        lengths = np.zeros(len(texts), np.int64)
        for rows, chunk in iter_chunks(texts, CHUNK_BYTES):
            indices, ngrams = _extract_ngrams(chunk)
            lengths[rows] = indices.sizes
            for lang_id, model in enumerate(self.models):
                neg_log_probs = -np.log2(model.probabilities(ngrams))
                bits[rows, lang_id] = indices.sums(neg_log_probs.take(indices.values))
        return bits / np.maximum(lengths, 1)[:, None], lengths

    def identify(self, text: Column | str = "text") -> Column:
        """Return a struct of ``lang``, ``score`` (0 to 1), ``cross_entropy`` and ``rejected``.

        The result depends only on the full text. Rejected texts keep their predicted language, and
        ties are broken alphabetically. If the text is null or has no letters, or no languages were
        trained, the result is 'und' with score 0, null cross-entropy and ``rejected`` set.
        """

        @arrow_udf("lang string, score double, cross_entropy double, rejected boolean")
        def language(texts: pa.Array) -> pa.Array:
            entropies, lengths = self.cross_entropies(texts)
            best = entropies.argmin(axis=1)
            min_entropy = entropies.min(axis=1)
            is_blank = lengths == 0
            score = np.exp(
                _log_posterior(entropies, lengths, self.sharpness).max(axis=1)
            )
            excess = (min_entropy - self.typical[best]) * _length_scale(lengths)
            labels = pa.array(self.languages).take(pa.array(best, mask=is_blank))
            fields = {
                "lang": labels.fill_null(UNDETERMINED),
                "score": pa.array(score * ~is_blank),
                "cross_entropy": pa.array(min_entropy, mask=is_blank),
                "rejected": pa.array(is_blank | (excess > self.tolerance[best])),
            }
            return pa.StructArray.from_arrays(list(fields.values()), list(fields))

        if not self.languages:
            return expr(
                f"named_struct('lang', '{UNDETERMINED}', 'score', 0D, "
                "'cross_entropy', double(NULL), 'rejected', true)"
            )
        return language(text)


def _length_scale(lengths: np.ndarray) -> np.ndarray:
    return np.sqrt(np.minimum(lengths, MAX_EFFECTIVE_LENGTH))


def _log_posterior(
    entropies: np.ndarray, lengths: np.ndarray, sharpness: float
) -> np.ndarray:
    logits = -sharpness * _length_scale(lengths)[:, None] * entropies
    return logits - np.logaddexp.reduce(logits, axis=1, keepdims=True)


def fit(
    docs: DataFrame, reject_rate: float = 0.01, max_ngrams: int | None = None
) -> LanguageIdentifier:
    """Train on every row with a ``lang`` and a ``text`` containing letters, including duplicates.

    About ``reject_rate`` of a known language's texts will be rejected; a language with too few
    texts to calibrate rejects none. All n-grams are stored by default. Set ``max_ngrams`` to prune
    the highest order to that many n-grams, ranked by relative frequency within their language.
    Discounts, context totals and all lower orders always use the unpruned counts.
    """
    examples = docs.select("lang", "text").dropna()
    examples = examples.withColumn("calibrates", pmod(xxhash64("text"), lit(10)) == 0)
    counts = materialize(
        examples.mapInArrow(
            _count_ngrams, "lang string, calibrates boolean, ngram long, count long"
        )
        .groupBy("lang", "ngram")
        .agg(
            F.sum("count").alias("all"),
            expr("sum(if(calibrates, 0, count))").alias("rest"),
        )
    )
    top_ngrams = (
        counts if max_ngrams is None else _select_top_ngrams(counts, max_ngrams)
    ).toArrow()

    languages = tuple(
        sorted(row.lang for row in counts.select("lang").distinct().collect())
    )
    identifier = _build_model_from_counts(languages, counts, top_ngrams, "all")
    if not languages:
        return identifier
    train_split_model = _build_model_from_counts(languages, counts, top_ngrams, "rest")
    calibrated_model = _calibrate(
        train_split_model, examples.where("calibrates"), reject_rate
    )
    return replace(calibrated_model, models=identifier.models)


def _count_ngrams(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        keys = batch.select(["lang", "calibrates"])
        for rows in keys.to_pandas().groupby(keys.column_names).indices.values():
            for _, chunk in iter_chunks(batch["text"].take(rows), CHUNK_BYTES):
                indices, ngrams = _extract_ngrams(chunk)
                labels = keys.take(np.full(len(ngrams), rows[0]))
                columns = [*labels.columns, ngrams, np.bincount(indices.values)]
                yield pa.record_batch(columns, ["lang", "calibrates", "ngram", "count"])


def _select_top_ngrams(counts: DataFrame, n_ngrams: int) -> DataFrame:
    totals = counts.groupBy("lang").agg(F.sum("all").alias("total"))
    freqs = join_lookups(counts, (totals, ["lang"])).withColumn(
        "share", expr("`all` / total")
    )
    return freqs.orderBy(desc("share"), "lang", "ngram").limit(n_ngrams)


def _build_model_from_counts(
    languages: tuple[str, ...], counts: DataFrame, top_ngrams: pa.Table, count_col: str
) -> LanguageIdentifier:
    """Build models that store ``top_ngrams`` and derive the rest from the unpruned ``counts``."""
    count, ngram = col(count_col), col("ngram")
    observed = counts.where(count > 0)
    top_ngrams = top_ngrams.filter(pc.field(count_col) > 0)
    by_context = observed.groupBy("lang", shiftright(ngram, SYMBOL_BITS).alias("ngram"))
    by_suffix = observed.groupBy(
        "lang", (ngram % 2 ** ((ORDER - 1) * SYMBOL_BITS)).alias("ngram")
    )
    contexts = by_context.agg(
        F.sum(count).alias("total"),
        count_if(count == 1).alias("once"),
        count_if(count == 2).alias("twice"),
    ).toArrow()
    suffixes = by_suffix.count().toArrow()

    def select_lang(table: pa.Table, lang: str, *columns: str) -> list[np.ndarray]:
        rows = table.filter(pc.field("lang") == lang).sort_by("ngram")
        return [rows[column].to_numpy() for column in ("ngram", *columns)]

    models = []
    for lang in languages:
        hashes, totals, singletons, doubletons = select_lang(
            contexts, lang, "total", "once", "twice"
        )
        discount = _estimate_discount(singletons.sum(), doubletons.sum())
        top = _Level.from_totals(
            *select_lang(top_ngrams, lang, count_col), hashes, totals, discount
        )
        models.append(
            KneserNey.from_highest(
                _Level.from_counts(*select_lang(suffixes, lang, "count")), top
            )
        )
    typical = np.zeros(len(models))
    tolerance = np.full(len(models), np.inf)
    return LanguageIdentifier(languages, tuple(models), typical, tolerance)


def _calibrate(
    model: LanguageIdentifier, holdout: DataFrame, reject_rate: float
) -> LanguageIdentifier:
    """Fit sharpness (by minimum log loss) and per-language rejection thresholds on ``holdout``."""

    def compute_metrics(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            entropies, lengths = model.cross_entropies(batch["text"])
            labels = pc.index_in(batch["lang"], pa.array(model.languages)).to_numpy()
            label_idx = np.arange(len(batch)), labels
            losses = [
                -_log_posterior(entropies, lengths, value)[label_idx]
                for value in SHARPNESS_GRID
            ]
            columns = [labels, entropies[label_idx], _length_scale(lengths), *losses]
            yield pa.record_batch(columns, ["truth", *metric_cols]).filter(lengths > 0)

    loss_cols = [f"loss_{step}" for step in range(len(SHARPNESS_GRID))]
    metric_cols = ["entropy", "precision", *loss_cols]
    schema = ", ".join(["truth int", *(f"{name} double" for name in metric_cols)])
    known_lang_docs = holdout.where(col("lang").isin(*model.languages))
    metrics = materialize(known_lang_docs.mapInArrow(compute_metrics, schema))

    typical = model.typical.copy()
    tolerance = model.tolerance.copy()
    summary = metrics.groupBy("truth").agg(
        percentile_approx("entropy", 0.5), array(*map(F.sum, loss_cols))
    )
    total_losses = np.zeros(len(SHARPNESS_GRID))
    for lang_id, median, lang_losses in summary.collect():
        typical[lang_id] = median
        total_losses += lang_losses
    excess = (col("entropy") - lit(typical.tolist())[col("truth")]) * col("precision")
    thresholds = metrics.groupBy("truth").agg(
        percentile_approx(excess, 1 - reject_rate), F.count("*")
    )
    for lang_id, threshold, n_texts in thresholds.collect():
        tolerance[lang_id] = threshold if n_texts >= MIN_CALIBRATION_TEXTS else np.inf
    sharpness = (
        SHARPNESS_GRID[total_losses.argmin()] if total_losses.any() else model.sharpness
    )
    return replace(model, typical=typical, tolerance=tolerance, sharpness=sharpness)
