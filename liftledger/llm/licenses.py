"""Paragraph-level detection of licence statements in documents.

Logistic regression on sparse word 1- to 3-grams predicts one probability per licence family, plus the probability that
a paragraph contains any licence statement. A family is reported only if the paragraph also matches one of its
templates. A statement without a confirmed family is labelled ``unknown``.
"""

import random
import re
from collections.abc import Iterator, Sequence
from dataclasses import dataclass, replace

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.functions import col, get, pmod, size, split, xxhash64

from liftledger.llm.license_notices import (
    LICENSE_CLAUSES,
    HARD_NEGATIVES,
    LICENSE_NAMES,
    OTHER_LICENSE_NAMES,
    NOTICE_TEMPLATES,
    VERSION_SUFFIXES,
)
from liftledger.llm.storage import read_arrays, write_arrays
from liftledger.llm.tasks import bounded_sample, sanitize_text, with_kernel
from liftledger.llm.words import Words, build_lowercase_table, positions_within_runs

UNKNOWN = "unknown"
FAMILIES = sorted({*LICENSE_NAMES, *LICENSE_CLAUSES})
MAX_SAMPLED_CHARS = 2_000

_FINDINGS_SCHEMA = "array<struct<family: string, start: int, end: int, probability: double, template_match: double>>"
_TEMPLATES = [
    (family, text)
    for texts in (LICENSE_NAMES, LICENSE_CLAUSES)
    for family in texts
    for text in texts[family]
]
_MAX_NGRAM_LENGTH = 3
_MIN_TEMPLATE_MATCH = 0.85
_EPOCHS = 12
_BATCH = 64
_LEARNING_RATE = 0.5
_RIDGE = 1e-5
_TEMPERATURES = np.geomspace(0.25, 4, 17)
# A line break after a word or comma continues the paragraph, as in hard-wrapped licence headers.
_PARAGRAPH = re.compile(r"[^\r\n]++(?:(?<=[\w,])\r?\n[^\r\n]++)*+")


def _ngrams(words: Words) -> Iterator[Words]:
    remaining_words = np.repeat(words.counts, words.counts) - positions_within_runs(
        words.counts
    )
    for length in range(1, _MAX_NGRAM_LENGTH + 1):
        yield words.chains(length).where(remaining_words >= length)


def _sigmoid(logits: np.ndarray) -> np.ndarray:
    return 0.5 + 0.5 * np.tanh(logits / 2)


@dataclass(frozen=True)
class LicenseModel:
    """Multi-label licence classifier.

    ``weights`` has one row per vocabulary n-gram, one column per family and a final column for any licence statement.
    """

    alphabet: np.ndarray
    ngrams: np.ndarray
    templates: np.ndarray | None = None
    weights: np.ndarray | None = None
    bias: np.ndarray | None = None
    statement_threshold: float = 0.5

    def features(self, paragraphs: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return the sorted (paragraph, n-gram) indices of the nonzero entries in the binary feature matrix."""
        flat_indices = []
        for ngrams in _ngrams(Words.of(paragraphs, self.alphabet)):
            vocab_indices = (
                pc.index_in(ngrams.hashes, pa.array(self.ngrams))
                .fill_null(-1)
                .to_numpy()
            )
            flat_indices.append(
                (ngrams.owners * len(self.ngrams) + vocab_indices)[vocab_indices >= 0]
            )
        return np.divmod(np.unique(np.concatenate(flat_indices)), len(self.ngrams))

    def dense_features(self, paragraphs: Sequence[str]) -> np.ndarray:
        """Return the dense feature matrix for a small set of paragraphs."""
        matrix = np.zeros((len(paragraphs), len(self.ngrams)), bool)
        matrix[self.features(paragraphs)] = True
        return matrix

    def logits(self, paragraphs: Sequence[str]) -> np.ndarray:
        """Compute the log-odds of every label for each paragraph."""
        rows, columns = self.features(paragraphs)
        return (
            np.column_stack(
                [
                    np.bincount(rows, weights[columns], len(paragraphs))
                    for weights in self.weights.T
                ]
            )
            + self.bias
        )

    def template_matches(self, paragraphs: Sequence[str]) -> np.ndarray:
        """Return the highest fraction of any one template's n-grams matched, per paragraph and family."""
        coverage = (
            self.dense_features(paragraphs)
            @ self.templates.T
            / self.templates.sum(axis=1)
        )
        template_families = np.array([family for family, _ in _TEMPLATES])
        return np.column_stack(
            [
                coverage[:, template_families == family].max(axis=1)
                for family in FAMILIES
            ]
        )


def _generate_training_examples(
    prose: Sequence[str], other_names: Sequence[str], count: int, rng: random.Random
) -> tuple[list[str], np.ndarray]:
    """Generate labelled paragraphs with zero to two licence statements, optionally surrounded by prose."""

    def sample_statement() -> tuple[str, str]:
        family = rng.choice([*FAMILIES, UNKNOWN, UNKNOWN])
        if family in LICENSE_CLAUSES and (
            family not in LICENSE_NAMES or rng.random() < 0.25
        ):
            return family, rng.choice(LICENSE_CLAUSES[family])
        name = rng.choice(LICENSE_NAMES.get(family, other_names))
        return family, rng.choice(NOTICE_TEMPLATES).format(
            name + rng.choice(VERSION_SUFFIXES)
        )

    texts, labels, prose = [], [], prose or HARD_NEGATIVES
    for _ in range(count):
        statements = [
            sample_statement() for _ in range(rng.choices([0, 1, 2], [4, 10, 1])[0])
        ]
        context = [
            rng.choice(prose if rng.random() < 0.8 else HARD_NEGATIVES)
            for _ in range(rng.randrange(3))
        ]
        texts.append(
            ". ".join([*context[:1], *(text for _, text in statements), *context[1:]])
        )
        labels.append(
            [*(family in dict(statements) for family in FAMILIES), bool(statements)]
        )
    return texts, np.array(labels, np.float32)


def _fit_logistic_regression(
    features: np.ndarray, labels: np.ndarray
) -> tuple[np.ndarray, np.ndarray]:
    """Fit an L2-regularized logistic regression for each label column using AdaGrad."""
    features = np.column_stack([features, np.ones(len(features), bool)])
    weights = np.zeros((features.shape[1], labels.shape[1]), np.float32)
    squared_gradient_sum = np.full_like(weights, 1e-6)
    for _ in range(_EPOCHS):
        for start in range(0, len(features), _BATCH):
            batch = features[start : start + _BATCH].astype(np.float32)
            targets = labels[start : start + _BATCH]
            gradient = (
                batch.T @ (_sigmoid(batch @ weights) - targets) / len(batch)
                + _RIDGE * weights
            )
            squared_gradient_sum += gradient**2
            weights -= _LEARNING_RATE * gradient / np.sqrt(squared_gradient_sum)
    return weights[:-1].astype(np.float64), weights[-1].astype(np.float64)


def _calibrate(
    model: LicenseModel,
    texts: Sequence[str],
    labels: np.ndarray,
    false_positive_rate: float,
) -> LicenseModel:
    """Temperature-scale each label to minimize log loss and set the statement threshold for ``false_positive_rate``."""
    logits = model.logits(texts)
    losses = [
        np.logaddexp(0, (1 - 2 * labels) * logits / temperature).sum(axis=0)
        for temperature in _TEMPERATURES
    ]
    temperature = _TEMPERATURES[np.argmin(losses, axis=0)]
    negative_scores = _sigmoid(logits / temperature)[labels[:, -1] == 0, -1]
    threshold = max(float(np.quantile(negative_scores, 1 - false_positive_rate)), 0.5)
    return replace(
        model,
        weights=model.weights / temperature,
        bias=model.bias / temperature,
        statement_threshold=threshold,
    )


def train_license_model(
    docs: DataFrame,
    *,
    text: str = "text",
    sample_size: int = 2_000,
    examples: int = 12_000,
    false_positive_rate: float = 0.001,
    seed: int = 0,
) -> LicenseModel:
    """Train a classifier on ``examples`` synthetic paragraphs that combine built-in statements with corpus prose.

    The prose is a sample of at most ``sample_size`` lines of up to ``MAX_SAMPLED_CHARS`` characters, excluding lines
    that match a template or mention licences. Calibration uses held-out lines and held-out unknown licence names.
    The built-in statements determine the model size. An empty corpus falls back to the built-in prose.
    """
    lines = split(sanitize_text(text), "\n")
    text_hash = xxhash64(text)
    candidates = docs.select(
        get(lines, pmod(text_hash, size(lines)).cast("int")).alias("line"),
        text_hash.alias("draw"),
    )
    candidates = candidates.where(F.length("line").between(1, MAX_SAMPLED_CHARS))
    sample = (
        bounded_sample(candidates, col("draw"), sample_size, docs.count())["line"]
        .unique()
        .to_pylist()
    )

    alphabet = build_lowercase_table(digits=True)
    template_texts = [template for _, template in _TEMPLATES]
    names = [
        name + version
        for group in (*LICENSE_NAMES.values(), OTHER_LICENSE_NAMES)
        for name in group
        for version in VERSION_SUFFIXES
    ]
    notices = (phrase.format(name) for phrase in NOTICE_TEMPLATES for name in names)
    vocab_words = Words.of([*template_texts, *HARD_NEGATIVES, *notices], alphabet)
    model = LicenseModel(
        alphabet,
        np.unique(np.concatenate([ngrams.hashes for ngrams in _ngrams(vocab_words)])),
    )
    model = replace(
        model, templates=model.dense_features(template_texts).astype(np.float32)
    )
    match_scores = model.template_matches(sample).max(axis=1)
    prose = [
        line
        for line, score in zip(sample, match_scores, strict=True)
        if score < _MIN_TEMPLATE_MATCH
    ]
    prose = [line for line in prose if "licen" not in line.lower()]

    rng = random.Random(seed)
    texts, labels = _generate_training_examples(
        prose[len(prose) // 4 :], OTHER_LICENSE_NAMES[3:], examples, rng
    )
    weights, bias = _fit_logistic_regression(model.dense_features(texts), labels)
    holdout = _generate_training_examples(
        prose[: len(prose) // 4], OTHER_LICENSE_NAMES[:3], examples // 4, rng
    )
    return _calibrate(
        replace(model, weights=weights, bias=bias), *holdout, false_positive_rate
    )


def save_license_model(spark: SparkSession, model: LicenseModel, path: str) -> None:
    """Save a model to a new directory."""
    write_arrays(spark, path, wording=_TEMPLATES, **vars(model))


def load_license_model(spark: SparkSession, path: str) -> LicenseModel:
    """Load a model written by ``save_license_model``. Raise ``ValueError`` if it was trained on different templates."""
    saved = read_arrays(spark, path)
    if not np.array_equal(saved.pop("wording"), _TEMPLATES):
        raise ValueError(f"the model at {path} was trained for other licence templates")
    return LicenseModel(**saved)


def _scan(model: LicenseModel, texts: pa.Array) -> tuple:
    paragraphs = [
        (row, match)
        for row, text in enumerate(texts.to_pylist())
        for match in _PARAGRAPH.finditer(text)
    ]
    probabilities = _sigmoid(model.logits([match[0] for _, match in paragraphs]))
    candidate_indices = np.flatnonzero(probabilities.max(axis=1) >= 0.5)
    findings = [[] for _ in range(len(texts))]
    for batch in np.array_split(candidate_indices, len(candidate_indices) // 1_000 + 1):
        for idx, matches in zip(
            batch,
            model.template_matches([paragraphs[idx][1][0] for idx in batch]),
            strict=True,
        ):
            (row, paragraph), (*family_probabilities, statement_probability) = (
                paragraphs[idx],
                probabilities[idx].tolist(),
            )
            confirmed = [
                (family, *paragraph.span(), probability, match)
                for family, probability, match in zip(
                    FAMILIES, family_probabilities, matches.tolist(), strict=True
                )
                if probability >= 0.5 and match >= _MIN_TEMPLATE_MATCH
            ]
            if not confirmed and statement_probability > model.statement_threshold:
                confirmed = [(UNKNOWN, *paragraph.span(), statement_probability, None)]
            findings[row] += confirmed
    return [
        sorted({family for family, *_ in doc_findings}) for doc_findings in findings
    ], findings


def scan_licenses(
    docs: DataFrame, model: LicenseModel, *, text: str = "text"
) -> DataFrame:
    """Add ``licenses``, the sorted licence families detected in the full text, and ``license_findings``.

    Each finding contains the ``family``, the paragraph's ``start`` and ``end`` offsets in code points, the calibrated
    ``probability`` and the ``template_match`` score (null for ``unknown``). A paragraph may match several families, so
    no tie-breaking is needed. Null and empty texts have no findings. All rows are preserved, and existing columns with
    the output names are overwritten.
    """
    return with_kernel(
        docs,
        _scan,
        [sanitize_text(text)],
        f"licenses array<string>, license_findings {_FINDINGS_SCHEMA}",
        model,
    )
