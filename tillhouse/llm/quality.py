"""Document quality scoring with co-training (Blum and Mitchell, 1998).

Two logistic classifiers are trained on separate views: the text content, and the page metadata
(its origin, plus size and layout statistics). In each round, both score all unlabelled documents
and pass their most confident predictions to the other as pseudo-labels. Finally, each is calibrated
on a holdout set, and their log odds are combined.
"""

import zlib
from collections.abc import Iterator, Sequence
from dataclasses import dataclass
from typing import NamedTuple, Self

import numpy as np
import pyarrow as pa
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from tillhouse.llm import arrays
from tillhouse.llm.arrays import Texts
from tillhouse.llm.corpus import store
from tillhouse.llm.optimize import minimize
from tillhouse.sources.scratch import scratch_scope

_TRIGRAM_BITS = 10
_CATEGORIES = 128
_MEASURES = 8
_LEVELS = 16
# Each feature takes one byte, and each view reads its own slice of the feature vector.
CONTENT_FEATURES = slice(0, 2**_TRIGRAM_BITS)
METADATA_FEATURES = slice(
    CONTENT_FEATURES.stop, CONTENT_FEATURES.stop + _CATEGORIES + _MEASURES * _LEVELS
)
_VIEWS = (CONTENT_FEATURES, METADATA_FEATURES)
_FIBONACCI_HASH = np.uint32(2654435761)
_PSEUDO_LABEL_SCHEMA = pa.schema({"doc_id": pa.int64(), "target": pa.float64()})


@dataclass(frozen=True)
class CoTrainingConfig:
    """Co-training settings. They cap the training set size regardless of corpus size.

    Attributes:
        metadata: the page metadata columns, each treated as a categorical feature.
        max_labels: the maximum number of labelled documents, sampled by hash. A quarter is held
            out for calibration.
        rounds: the number of times the views exchange pseudo-labels.
        per_round: the maximum number of pseudo-labels per view per round, split to match the class
            balance of the labels.
        confidence: the minimum predicted probability for a pseudo-label.
    """

    metadata: Sequence[str] = ("source", "lang")
    max_labels: int = 8000
    rounds: int = 3
    per_round: int = 400
    confidence: float = 0.9


class LogisticModel(NamedTuple):
    """A logistic regression model."""

    weights: np.ndarray
    bias: float

    @classmethod
    def fit(cls, features: np.ndarray, targets: np.ndarray, penalty: float) -> Self:
        """Minimize log loss with an L2 ``penalty``. With no examples, the model predicts 0.5."""

        def loss(params: np.ndarray) -> tuple[float, np.ndarray]:
            logits = features @ params[:-1].astype(features.dtype) + params[-1]
            errors = _sigmoid(logits) - targets
            gradient = np.append(errors.astype(features.dtype) @ features, errors.sum())
            log_loss = (np.logaddexp(0, logits) - targets * logits).sum()
            return (
                log_loss + penalty / 2 * (params @ params),
                gradient + penalty * params,
            )

        params = minimize(loss, np.zeros(features.shape[1] + 1))
        return cls(params[:-1], params[-1])

    def log_odds(self, features: np.ndarray) -> np.ndarray:
        """Return each row's log odds. Results, including rounding, are independent of batching."""
        return np.einsum("ij,j->i", features, self.weights) + self.bias


@dataclass(frozen=True)
class QualityModel:
    """Calibrated classifiers for the content and metadata views.

    Attributes:
        metadata: the columns that the metadata view reads.
        views: the content model and the metadata model.
        prior: the prior log odds that a document is high quality.
        exchanged: the number of pseudo-labels produced by each view in each round.
    """

    metadata: Sequence[str]
    views: Sequence[LogisticModel]
    prior: float
    exchanged: Sequence[tuple[int, ...]]

    def probabilities(self, features: np.ndarray) -> list[np.ndarray]:
        """Return the content, metadata and combined probabilities of high quality."""
        logits = [
            model.log_odds(features[:, view]) for model, view in zip(self.views, _VIEWS)
        ]
        return [_sigmoid(x) for x in (*logits, sum(logits) - self.prior)]


class _Examples(NamedTuple):
    doc_ids: np.ndarray
    features: np.ndarray
    targets: np.ndarray

    @classmethod
    def collect(cls, df: DataFrame) -> Self:
        table = df.select("doc_id", "features", "target").toArrow().sort_by("doc_id")
        doc_ids, features, targets = table.columns
        return cls(doc_ids.to_numpy(), _to_feature_matrix(features), targets.to_numpy())

    def where(self, mask: np.ndarray) -> Self:
        return type(self)(*(column[mask] for column in self))

    def extended(self, other: Self) -> Self:
        return type(self)(*map(np.concatenate, zip(self, other)))


def co_train(
    documents: DataFrame,
    labels: DataFrame,
    config: CoTrainingConfig = CoTrainingConfig(),
) -> QualityModel:
    """Train both views on ``labels``, which have ``doc_id`` and a ``quality`` of 0 or 1.

    Labels with a null or no matching document are ignored, and multiple labels for a document are
    averaged. Documents are deduplicated by ``doc_id``, and those with a null ``doc_id`` are
    dropped. With no labels, the model scores every document 0.5.
    """
    with scratch_scope(documents.sparkSession):
        return _co_train(documents, labels, config)


def _co_train(
    documents: DataFrame, labels: DataFrame, config: CoTrainingConfig
) -> QualityModel:
    valid_labels = labels.selectExpr(
        "bigint(doc_id) AS doc_id", "double(quality) AS target"
    ).dropna()
    mean_labels = valid_labels.groupBy("doc_id").agg(F.avg("target").alias("target"))
    sampled_labels = store(
        mean_labels.orderBy(F.xxhash64("doc_id")).limit(config.max_labels)
    )

    @F.arrow_udf("binary")
    def pack_features(texts: pa.Array, categories: pa.Array) -> pa.Array:
        matrix = _extract_features(texts, categories)
        return Texts(
            matrix.ravel(), np.arange(len(texts) + 1) * METADATA_FEATURES.stop
        ).to_arrow()

    features = pack_features(*_build_input_columns(config.metadata)).alias("features")
    features_df = store(
        documents.select(F.col("doc_id").cast("long"), features)
    ).dropna()

    labelled = _fetch_examples(sampled_labels, features_df)
    is_holdout = arrays.mix64(labelled.doc_ids) % 4 == 0
    prior = _logit((labelled.targets.sum() + 1) / (len(labelled.targets) + 2))
    train_sets = [labelled.where(~is_holdout)] * len(_VIEWS)
    models, pseudo_label_counts = list(map(_fit_view, train_sets, _VIEWS)), []
    for _ in range(config.rounds):
        used_ids = np.concatenate(
            [labelled.doc_ids, *(examples.doc_ids for examples in train_sets)]
        )
        from_content, from_metadata = _select_confident_examples(
            features_df, models, used_ids, prior, config
        )
        train_sets = [
            train_sets[0].extended(from_metadata),
            train_sets[1].extended(from_content),
        ]
        models = list(map(_fit_view, train_sets, _VIEWS))
        pseudo_label_counts.append(
            (len(from_content.targets), len(from_metadata.targets))
        )

    holdout = labelled.where(is_holdout)
    views = [
        _calibrate(m, holdout.features[:, v], holdout.targets)
        for m, v in zip(models, _VIEWS)
    ]
    return QualityModel(config.metadata, views, prior, pseudo_label_counts)


def score(
    documents: DataFrame, model: QualityModel, threshold: float = 0.5
) -> DataFrame:
    """Add ``content_score``, ``metadata_score``, ``quality_score`` and ``keep`` to every row.

    The scores are probabilities, and ``keep`` is true when ``quality_score >= threshold``. Null
    text is scored as empty, and blank text is never kept. Null metadata is treated as an ordinary
    category. Existing columns with these names are overwritten.
    """
    score_columns = ["content_score", "metadata_score", "quality_score"]

    @F.arrow_udf(", ".join(f"{name} double" for name in score_columns))
    def predict(texts: pa.Array, categories: pa.Array) -> pa.Array:
        return pa.StructArray.from_arrays(
            model.probabilities(_extract_features(texts, categories)), score_columns
        )

    # Mark the UDF nondeterministic so Spark does not re-evaluate it for a filter on its result.
    scores = predict.asNondeterministic()(*_build_input_columns(model.metadata))
    scored = documents.withColumn("keep", scores)
    keep = (F.col("keep.quality_score") >= threshold) & F.col("text").rlike(
        r"\S"
    ).eqNullSafe(True)
    return scored.withColumns(
        {**{name: F.col("keep")[name] for name in score_columns}, "keep": keep}
    )


def _build_input_columns(metadata: Sequence[str]) -> tuple[Column, Column]:
    categories = (
        F.pmod(F.xxhash64(F.lit(name), name), F.lit(_CATEGORIES)) for name in metadata
    )
    return F.col("text").cast("string"), F.array(*categories).cast("array<int>")


def _extract_features(column: pa.Array, categories: pa.Array) -> np.ndarray:
    features = np.zeros((len(column), METADATA_FEATURES.stop), np.uint8)
    for rows in arrays.iter_chunk_slices(column, 1 << 17):
        texts = Texts.of(column[rows])
        features[rows, CONTENT_FEATURES] = np.rint(
            255 * np.sqrt(_compute_trigram_frequencies(texts))
        )
        levels = np.clip(
            _LEVELS * _compute_page_stats(texts)[:, :, None] - np.arange(_LEVELS), 0, 1
        )
        features[rows, -_MEASURES * _LEVELS :] = np.rint(64 * levels).reshape(
            len(levels), -1
        )
    row_indices = arrays.expand_groups(categories.value_lengths().to_numpy())[0]
    features[row_indices, METADATA_FEATURES.start + categories.flatten().to_numpy()] = (
        32
    )
    return features


def _compute_trigram_frequencies(texts: Texts) -> np.ndarray:
    """Return each text's relative byte trigram frequencies by hash bucket."""
    data = texts.data.astype(np.uint32)
    trigrams = data[:-2] << 16 | data[1:-1] << 8 | data[2:]
    buckets = (trigrams * _FIBONACCI_HASH) >> (32 - _TRIGRAM_BITS)
    ranges = zip(texts.bounds[:-1], np.maximum(texts.bounds[1:] - 2, 0))
    counts = np.stack(
        [np.bincount(buckets[a:b], minlength=CONTENT_FEATURES.stop) for a, b in ranges]
    )
    return counts / np.maximum(counts.sum(axis=1, keepdims=True), 1)


def _compute_page_stats(texts: Texts) -> np.ndarray:
    """Return per-page statistics scaled to roughly [0, 1].

    These are size, mean line and word length, compression ratio and character class frequencies.
    """
    pages = np.split(texts.data, texts.bounds[1:-1])
    counts = np.stack([np.bincount(page, minlength=256) for page in pages])
    sizes = np.maximum(counts.sum(axis=1), 1)

    def byte_ratio(first: str, last: str) -> np.ndarray:
        return counts[:, ord(first) : ord(last) + 1].sum(axis=1) / sizes

    uppercase = byte_ratio("A", "Z")
    digits = byte_ratio("0", "9")
    punctuation = byte_ratio(",", ".")
    plain_text = (
        byte_ratio("a", "z") + byte_ratio("\x80", "\xff") + byte_ratio("\t", " ")
    )
    symbols = 1 - uppercase - digits - punctuation - plain_text
    return np.stack(
        [
            np.log2(sizes) / 16,
            np.log2(sizes / (counts[:, ord("\n")] + 1)) / 12,
            np.log2(sizes / (counts[:, ord(" ")] + 1)) / 5,
            np.array([len(zlib.compress(page, 1, wbits=-12)) for page in pages])
            / sizes,
            *np.sqrt(np.maximum([uppercase, digits, punctuation, symbols], 0)),
        ],
        axis=1,
    )


def _to_feature_matrix(features: pa.Array | pa.ChunkedArray) -> np.ndarray:
    return Texts.of(features).data.reshape(-1, METADATA_FEATURES.stop)


def _fit_view(examples: _Examples, view: slice) -> LogisticModel:
    scaled = examples.features[:, view] / np.float32(255)
    mean = scaled.sum(axis=0) / max(len(scaled), 1)
    scaled -= mean
    weights, bias = LogisticModel.fit(scaled, examples.targets, penalty=0.05)
    return LogisticModel(weights / 255, bias - mean @ weights)


def _calibrate(
    model: LogisticModel, features: np.ndarray, targets: np.ndarray
) -> LogisticModel:
    """Apply Platt scaling using the holdout labels, provided both classes are present."""
    n_pos, n_neg = targets.sum(), (1 - targets).sum()
    if min(n_pos, n_neg) == 0:
        return model
    smoothed_targets = targets * (n_pos + 1) / (n_pos + 2) + (1 - targets) / (n_neg + 2)
    (slope,), intercept = LogisticModel.fit(
        model.log_odds(features)[:, None], smoothed_targets, penalty=1e-3
    )
    return LogisticModel(slope * model.weights, slope * model.bias + intercept)


def _fetch_examples(targets: DataFrame, features_df: DataFrame) -> _Examples:
    """Collect the features for a table of ``doc_id`` and ``target``, whose size the config caps."""
    joined = features_df.join(F.broadcast(targets), "doc_id")
    return _Examples.collect(
        joined.groupBy("doc_id", "target").agg(F.max("features").alias("features"))
    )


def _select_confident_examples(
    features_df: DataFrame,
    models: Sequence[LogisticModel],
    used_ids: np.ndarray,
    prior: float,
    config: CoTrainingConfig,
) -> Iterator[_Examples]:
    """Yield each view's most confident positive and negative examples among unused documents."""

    def score_batches(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            rows = batch.filter(~np.isin(batch["doc_id"].to_numpy(), used_ids))
            features = _to_feature_matrix(rows["features"])
            logits = (
                model.log_odds(features[:, view]) for model, view in zip(models, _VIEWS)
            )
            yield pa.record_batch(
                [rows["doc_id"], *logits], ["doc_id", "content", "metadata"]
            )

    scored = store(
        features_df.mapInArrow(
            score_batches, "doc_id long, content double, metadata double"
        )
    )
    n_pos = round(config.per_round * _sigmoid(prior))

    def select_pseudo_labels(view: str) -> Iterator[tuple[int, float]]:
        for target, count in ((1.0, n_pos), (0.0, config.per_round - n_pos)):
            margin = F.col(view) * (2 * target - 1)
            confident = scored.where(margin >= _logit(config.confidence))
            yield from (
                (row.doc_id, target)
                for row in confident.orderBy(-margin, "doc_id").take(count)
            )

    labels_by_view = [
        dict(select_pseudo_labels("content")),
        dict(select_pseudo_labels("metadata")),
    ]
    all_labels = labels_by_view[0] | labels_by_view[1]
    label_table = pa.table(
        [list(all_labels), list(all_labels.values())], schema=_PSEUDO_LABEL_SCHEMA
    )
    examples = _fetch_examples(
        features_df.sparkSession.createDataFrame(label_table), features_df
    )
    for targets in labels_by_view:
        selected = examples.where(np.isin(examples.doc_ids, list(targets)))
        yield selected._replace(
            targets=np.array([targets[doc_id] for doc_id in selected.doc_ids], float)
        )


def _sigmoid(log_odds: np.ndarray | float) -> np.ndarray:
    return (1 + np.tanh(log_odds / 2)) / 2


def _logit(probability: float) -> float:
    return float(np.log(probability / (1 - probability)))
