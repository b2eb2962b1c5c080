"""Language identification using interpolated Kneser-Ney character models.

Texts are normalized to lowercase letters, with each run of other characters collapsed to one separator. Spark counts
the 4-grams of all labelled texts and fits one model per language. A text is assigned the language with the lowest
cross-entropy per character, and is rejected if that value is far above that of held-out texts in the language.
"""

import math
from collections import defaultdict
from collections.abc import Iterable, Iterator, Sequence
from dataclasses import dataclass, replace
from functools import partial

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark import Broadcast
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    array,
    broadcast,
    ceil,
    col,
    count,
    count_distinct,
    inline,
    lit,
    log2,
    map_from_arrays,
    percentile,
    pmod,
    shiftrightunsigned,
    sqrt,
    struct,
    when,
    xxhash64,
)

from liftledger.llm.storage import read_arrays, write_arrays
from liftledger.llm.tasks import (
    BLOCK_SIZE,
    iter_block_slices,
    broadcast_model,
    sanitize_text,
    with_kernel,
)
from liftledger.llm.words import to_code_points, build_lowercase_table, mix64
from liftledger.plans.concurrency import run_concurrently
from liftledger.plans.scratch import materialize, scratch_scope

UNDETERMINED = "und"
ORDER = 4
MAX_LANGUAGES = 2_000

# Four 16-bit symbols are packed into one 64-bit n-gram. No symbol is 0, so n-grams of different orders never collide.
_SYMBOL_BITS = 16
_GAP, _BEFORE_TEXT = 1, 2
_DEFAULT_DISCOUNT = 0.75
_NGRAM_COUNTS_SCHEMA = "lang string, set_aside boolean, gram long, count long"

_CALIBRATION_SPLIT_MODULUS = 8
_MIN_CALIBRATION_TEXTS = 10
# The spread of cross-entropy scales with sqrt(1 + _STABLE_TEXT_LENGTH / length), so short texts get a looser threshold.
_STABLE_TEXT_LENGTH = 256
# Small or very uniform samples estimate the tail poorly, so the threshold has a minimum margin above the baseline.
_LOWEST_LIMIT_DEVIATIONS = 5
_LOWEST_LIMIT_BITS = 0.2
_TEMPERATURES = (1.0, 2.0, 4.0, 8.0, 16.0, 32.0, 64.0)


@dataclass(frozen=True)
class SortedHashes:
    """A lookup table stored as two parallel arrays, sorted by key hash."""

    hashes: np.ndarray
    values: np.ndarray

    @classmethod
    def of(cls, keys: np.ndarray, values: np.ndarray) -> "SortedHashes":
        """Build a table from distinct keys and their values."""
        order = np.argsort(hashes := mix64(keys))
        return cls(hashes[order], values[order].astype(np.float32))

    def get(self, hashes: np.ndarray, default: float) -> np.ndarray:
        """Look up hashed keys by binary search."""
        if not len(self.hashes):
            return np.full(len(hashes), default)
        indices = np.searchsorted(self.hashes, hashes).clip(max=len(self.hashes) - 1)
        return np.where(self.hashes[indices] == hashes, self.values[indices], default)


@dataclass(frozen=True)
class CharacterModel:
    """P(symbol | context) = share(context + symbol) + backoff(context) * P(symbol | context[1:])."""

    shares: SortedHashes
    backoffs: SortedHashes

    @classmethod
    def of(cls, ngrams: np.ndarray, probs: np.ndarray) -> "CharacterModel":
        """Build a model, using the probability mass freed by discounting and pruning as the backoff weights."""
        contexts, context_idx = np.unique(ngrams >> _SYMBOL_BITS, return_inverse=True)
        return cls(
            SortedHashes.of(ngrams, probs),
            SortedHashes.of(contexts, 1 - np.bincount(context_idx, probs)),
        )


@dataclass(frozen=True)
class LanguageModel:
    """One character model per language, with calibration parameters estimated on held-out texts."""

    alphabet: np.ndarray
    languages: Sequence[str]
    models: Sequence[CharacterModel]
    usual_bits: Sequence[float]
    limit_bits: float = math.inf
    temperature: float = 1.0

    def _bits(self, ngrams: np.ndarray) -> np.ndarray:
        probs = np.full((len(self.models), len(ngrams)), 0.5**_SYMBOL_BITS)
        for order in range(1, ORDER + 1):
            suffixes, suffix_idx = _dictionary_encode(
                ngrams & np.uint64((1 << _SYMBOL_BITS * order) - 1)
            )
            suffix_hashes = mix64(suffixes)
            context_hashes = mix64(suffixes >> _SYMBOL_BITS)
            for row, model in zip(probs, self.models, strict=True):
                row *= model.backoffs.get(context_hashes, 1.0)[suffix_idx]
                row += model.shares.get(suffix_hashes, 0.0)[suffix_idx]
        # Multiples of 2 ** -16 sum exactly, so a text's result does not depend on which block it is in.
        return np.rint(-np.log2(probs) * 65536) / 65536

    def cross_entropies(self, texts: Sequence[str]) -> tuple[np.ndarray, np.ndarray]:
        """Return each full text's cross-entropy (bits per symbol) under each language, and its symbol count."""
        bits = np.zeros((len(texts), len(self.models)))
        lengths = np.zeros(len(texts), np.int64)
        for text_idx, ngrams in _iter_ngram_batches(texts, self.alphabet):
            unique_ngrams, ngram_idx = _dictionary_encode(ngrams)
            lengths += np.bincount(text_idx, minlength=len(texts))
            for lang_idx, ngram_bits in enumerate(self._bits(unique_ngrams)):
                bits[:, lang_idx] += np.bincount(
                    text_idx, ngram_bits[ngram_idx], len(texts)
                )
        return bits / np.maximum(lengths, 1)[:, None], lengths


def _build_symbol_table() -> np.ndarray:
    letters = build_lowercase_table(digits=False)
    # Letters above U+FFFF map to their UTF-16 high surrogate, so each block of 1,024 code points shares one symbol.
    return np.where(
        letters > 0xFFFF, 0xD7C0 + (letters >> 10), np.maximum(letters, _GAP)
    ).astype(np.uint16)


def _dictionary_encode(values: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    encoded = pa.array(values).dictionary_encode()
    return encoded.dictionary.to_numpy(), encoded.indices.to_numpy().astype(np.intp)


def _iter_ngram_batches(
    texts: Sequence[str], alphabet: np.ndarray
) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Yield the text index and n-gram for every symbol, in batches of bounded size."""
    code_points, offsets = to_code_points([" " * (ORDER - 1) + text for text in texts])
    symbols = alphabet[code_points]
    symbols[offsets[:-1, None] + np.arange(ORDER - 2)] = _BEFORE_TEXT
    symbols = symbols[(symbols != _GAP) | (np.roll(symbols, 1) != _GAP)]
    text_starts = np.flatnonzero(symbols == _BEFORE_TEXT)[:: ORDER - 2]
    for start in range(ORDER - 1, len(symbols), 2 * BLOCK_SIZE):
        end = min(start + 2 * BLOCK_SIZE, len(symbols))
        lagged_symbols = (
            symbols[start - lag : end - lag].astype(np.uint64) for lag in range(ORDER)
        )
        ngrams = sum(
            symbol << _SYMBOL_BITS * lag for lag, symbol in enumerate(lagged_symbols)
        )
        text_idx = np.repeat(
            np.arange(len(texts)), np.diff(text_starts.clip(start, end), append=end)
        )
        in_text = (symbols[start:end] != _BEFORE_TEXT) & (
            symbols[start - 1 : end - 1] != _BEFORE_TEXT
        )
        yield text_idx[in_text], ngrams[in_text]


def _count_ngrams(
    alphabet: Broadcast, batches: Iterable[pa.RecordBatch]
) -> Iterator[pa.RecordBatch]:
    for batch in batches:
        for group in (
            pa.table(batch).group_by(["lang", "set_aside"]).aggregate([]).to_pylist()
        ):
            texts = batch["text"].filter(
                pc.and_(
                    *(pc.equal(batch[name], value) for name, value in group.items())
                )
            )
            partial_counts = [
                pa.table(
                    list(np.unique(ngrams.view(np.int64), return_counts=True)),
                    ["gram", "count"],
                )
                for block in iter_block_slices(texts)
                for _, ngrams in _iter_ngram_batches(
                    texts[block].to_pylist(), alphabet.value
                )
            ]
            if partial_counts:
                totals = (
                    pa.concat_tables(partial_counts)
                    .group_by("gram", use_threads=False)
                    .aggregate([("count", "sum")])
                )
                labels = {
                    name: pa.repeat(value, len(totals)) for name, value in group.items()
                }
                yield from pa.table(
                    {**labels, "gram": totals["gram"], "count": totals["count_sum"]}
                ).to_batches()


def _kneser_ney_counts(counts: DataFrame) -> DataFrame:
    """Return raw counts for the highest order and continuation counts (distinct preceding symbols) for lower orders."""

    def suffix(order: int) -> Column:
        return (
            col("gram").bitwiseAND((1 << _SYMBOL_BITS * order) - 1)
            if order < ORDER
            else col("gram")
        )

    suffixes = [
        struct(
            lit(order).alias("order"),
            suffix(order).alias("gram"),
            suffix(order + 1).alias("longer"),
        )
        for order in range(1, ORDER + 1)
    ]
    adjusted_count = when(col("order") == ORDER, F.sum("count")).otherwise(
        count_distinct("longer")
    )
    exploded = counts.select("lang", "count", inline(array(suffixes)))
    return exploded.groupBy("lang", "order", "gram").agg(adjusted_count.alias("n"))


def _fit_character_models(
    counts: DataFrame, languages: Sequence[str], max_ngrams: int
) -> list[CharacterModel]:
    """Smooth all n-grams, then collect the most frequent, splitting ``max_ngrams`` evenly by language and order."""
    ngrams = materialize(
        _kneser_ney_counts(counts).withColumn("size_class", ceil(log2("n")))
    )
    histograms = defaultdict(dict)
    for lang, order, bucket, bucket_count in (
        ngrams.groupBy("lang", "order", "size_class").count().collect()
    ):
        histograms[lang, order][bucket] = bucket_count

    params = []
    for (lang, order), histogram in histograms.items():
        singletons = histogram.get(0)
        doubletons = histogram.get(1)
        discount = (
            singletons / (singletons + 2 * doubletons)
            if singletons and doubletons
            else _DEFAULT_DISCOUNT
        )
        min_bucket = 0
        while (
            sum(n for bucket, n in histogram.items() if bucket >= min_bucket)
            * len(histograms)
            > max_ngrams
        ):
            min_bucket += 1
        params.append(
            {
                "lang": lang,
                "order": order,
                "discount": discount,
                "lowest_class": min_bucket,
            }
        )

    # Window partitions are bounded, as a context has at most one row per symbol.
    context_window = Window.partitionBy(
        "lang", shiftrightunsigned("gram", _SYMBOL_BITS)
    )
    top_ngrams = (
        ngrams.join(
            broadcast(
                counts.sparkSession.createDataFrame(pa.Table.from_pylist(params))
            ),
            ["lang", "order"],
        )
        .withColumn(
            "share", (col("n") - col("discount")) / F.sum("n").over(context_window)
        )
        .where(col("size_class") >= col("lowest_class"))
        .select("lang", "gram", "share")
        .toArrow()
        .sort_by("gram")
    )
    lang_tables = (
        top_ngrams.filter(pc.equal(top_ngrams["lang"], lang)) for lang in languages
    )
    return [
        CharacterModel.of(
            table["gram"].to_numpy().view(np.uint64), table["share"].to_numpy()
        )
        for table in lang_tables
    ]


def _compute_calibration_metrics(
    model: LanguageModel, texts: pa.Array, langs: pa.Array
) -> tuple:
    """Return each text's cross-entropy under its true language, its length and its log loss at each temperature."""
    entropies, lengths = model.cross_entropies(texts.to_pylist())
    label_idx = (
        np.arange(len(texts)),
        pc.index_in(langs, pa.array(model.languages)).to_numpy(),
    )
    losses = [
        -np.log(_posterior(entropies, lengths, temperature)[label_idx].clip(1e-9))
        for temperature in _TEMPERATURES
    ]
    return entropies[label_idx], lengths, np.column_stack(losses).tolist()


def _posterior(
    entropies: np.ndarray, lengths: np.ndarray, temperature: float
) -> np.ndarray:
    odds = np.exp2(
        (entropies.min(axis=1, keepdims=True) - entropies)
        * lengths[:, None]
        / temperature
    )
    return odds / odds.sum(axis=1, keepdims=True)


def _quantile(bits: Column, level: float) -> Column:
    """Return a quantile aggregate. Rounding leaves at most a few thousand distinct values, so it can be exact."""
    return percentile(F.round(bits, 2), level)


def _calibrate(
    model: LanguageModel, holdout: DataFrame, false_rejection_rate: float
) -> LanguageModel:
    output_schema = "bits double, length long, losses array<double>"
    metrics = with_kernel(
        holdout,
        _compute_calibration_metrics,
        [col("text"), col("lang")],
        output_schema,
        model,
    )
    metrics = materialize(metrics.where(col("length") > 0).drop("text"))
    medians = (
        metrics.rollup("lang").agg(_quantile(col("bits"), 0.5), count("*")).collect()
    )
    baselines = {
        lang: bits
        for lang, bits, n_texts in medians
        if n_texts >= _MIN_CALIBRATION_TEXTS
    }
    if not baselines:
        return model
    baseline_bits = [
        baselines.get(lang, max(baselines.values())) for lang in model.languages
    ]
    residual = (
        col("bits")
        - map_from_arrays(lit(model.languages), lit(baseline_bits))[col("lang")]
    )
    excess = residual / sqrt(1 + _STABLE_TEXT_LENGTH / col("length"))
    tail_quantile, stddev, *losses = metrics.agg(
        _quantile(excess, 1 - false_rejection_rate),
        F.round(F.stddev(excess), 3),
        *(F.sum(col("losses")[i]) for i in range(len(_TEMPERATURES))),
    ).first()
    threshold = max(
        tail_quantile, _LOWEST_LIMIT_DEVIATIONS * stddev, _LOWEST_LIMIT_BITS
    )
    return replace(
        model,
        usual_bits=baseline_bits,
        limit_bits=threshold,
        temperature=_TEMPERATURES[np.argmin(losses)],
    )


def train_language_model(
    labelled: DataFrame,
    *,
    text: str = "text",
    lang: str = "lang",
    max_ngrams: int = 2_000_000,
    false_rejection_rate: float = 0.002,
) -> LanguageModel:
    """Train on the full text of every row with a language label. Rows are not deduplicated.

    The model keeps up to ``max_ngrams`` of the most frequent n-grams, using at most 24 bytes each. For calibration, one
    text in eight is held out and scored by a model trained on the rest; at most ``false_rejection_rate`` of the
    held-out texts exceed the rejection threshold. With fewer than ten held-out texts, the threshold is infinite. If no
    labelled text contains a letter, the model has no languages.
    """
    alphabet = _build_symbol_table()
    examples = labelled.where(col(lang).isNotNull()).select(
        col(lang).cast("string").alias("lang"),
        (pmod(xxhash64(text), lit(_CALIBRATION_SPLIT_MODULUS)) == 0).alias("set_aside"),
        sanitize_text(text).alias("text"),
    )
    with scratch_scope(spark := labelled.sparkSession):
        counts = materialize(
            examples.mapInArrow(
                partial(_count_ngrams, broadcast_model(spark, alphabet)),
                _NGRAM_COUNTS_SCHEMA,
            )
            .groupBy("lang", "set_aside", "gram")
            .agg(F.sum("count").alias("count"))
        )
        languages = [
            row.lang
            for row in counts.select("lang")
            .distinct()
            .orderBy("lang")
            .take(MAX_LANGUAGES + 1)
        ]
        if len(languages) > MAX_LANGUAGES:
            raise ValueError(
                f"the column {lang} holds more than {MAX_LANGUAGES} languages"
            )
        if not languages:
            return LanguageModel(alphabet, [], [], [])
        train_counts = counts.where(~col("set_aside"))

        def run_calibration() -> LanguageModel:
            calibration_model = LanguageModel(
                alphabet, languages, [], [0.0] * len(languages)
            )
            if train_counts.isEmpty():
                return calibration_model
            calibration_model = replace(
                calibration_model,
                models=_fit_character_models(train_counts, languages, max_ngrams),
            )
            return _calibrate(
                calibration_model, examples.where("set_aside"), false_rejection_rate
            )

        calibrated, models = run_concurrently(
            spark,
            run_calibration,
            partial(_fit_character_models, counts, languages, max_ngrams),
        )
        return replace(calibrated, models=models)


def save_language_model(spark: SparkSession, model: LanguageModel, path: str) -> None:
    """Save a model to a new directory for later inference on unlabelled corpora."""
    arrays = {
        f"{i}.{name}.{field}": values
        for i, char_model in enumerate(model.models)
        for name, table in vars(char_model).items()
        for field, values in vars(table).items()
    }
    write_arrays(
        spark,
        path,
        **{name: value for name, value in vars(model).items() if name != "models"},
        **arrays,
    )


def load_language_model(spark: SparkSession, path: str) -> LanguageModel:
    """Load a model written by ``save_language_model``."""
    arrays = read_arrays(spark, path)

    def load_table(name: str) -> SortedHashes:
        return SortedHashes(arrays[f"{name}.hashes"], arrays[f"{name}.values"])

    languages = arrays["languages"].tolist()
    baseline_bits = arrays["usual_bits"].tolist()
    models = [
        CharacterModel(load_table(f"{i}.shares"), load_table(f"{i}.backoffs"))
        for i in range(len(languages))
    ]
    return LanguageModel(
        arrays["alphabet"],
        languages,
        models,
        baseline_bits,
        arrays["limit_bits"],
        arrays["temperature"],
    )


def _predict_languages(model: LanguageModel, texts: pa.Array) -> tuple:
    texts = texts.to_pylist()
    if not model.languages:
        return (
            [UNDETERMINED] * len(texts),
            [0.0] * len(texts),
            [None] * len(texts),
            [True] * len(texts),
        )
    entropies, lengths = model.cross_entropies(texts)
    best_idx = entropies.argmin(axis=1)
    bits = entropies.min(axis=1)
    excess = (bits - np.take(model.usual_bits, best_idx)) / np.sqrt(
        1 + _STABLE_TEXT_LENGTH / np.maximum(lengths, 1)
    )
    fit_factor = 1 / (1 + (excess.clip(0) / model.limit_bits) ** 4)
    score = _posterior(entropies, lengths, model.temperature).max(axis=1) * fit_factor
    has_no_letters = np.array([not any(map(str.isalpha, text)) for text in texts])
    return (
        pa.array([*model.languages, UNDETERMINED]).take(
            np.where(has_no_letters, len(model.languages), best_idx)
        ),
        np.where(has_no_letters, 0.0, score),
        pa.array(bits, mask=has_no_letters),
        has_no_letters | (excess > model.limit_bits),
    )


def identify_language(
    docs: DataFrame, model: LanguageModel, *, text: str = "text"
) -> DataFrame:
    """Add ``lang_pred``, ``score``, ``cross_entropy`` (bits per character) and ``rejected``, using only the full text.

    The score is the posterior probability over the trained languages, times a factor that decays from 1 at the baseline
    cross-entropy to 0.5 at the rejection threshold. Rejected texts still report their closest language. Texts that are
    null, empty or have no letters are labelled ``und``, score 0 and are rejected, as are all texts if the model has no
    languages. Ties go to the language that sorts first. All rows are preserved, and existing columns with the output
    names are overwritten.
    """
    output_schema = (
        "lang_pred string, score double, cross_entropy double, rejected boolean"
    )
    return with_kernel(
        docs, _predict_languages, [sanitize_text(text)], output_schema, model
    )
