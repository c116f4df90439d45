"""Detect license statements with a trained paragraph classifier that runs entirely in the JVM.

A multinomial logistic regression over sparse word unigrams and bigrams predicts a license family or `unknown`.
Positive examples are templates augmented with word dropout, half of them prefixed with background text from the
corpus. The unknown class is trained on that background text and on hard negatives. A temperature and a logit offset
for the unknown class are calibrated on held-out examples. A prediction is confirmed only if the paragraph contains
enough bigrams from one of the predicted family's templates.

The vocabulary comes from the templates and hard negatives, so model size is independent of the corpus. The model is
embedded in the query plan as a literal, so paragraphs are scored without a shuffle.
"""

from collections import Counter
from collections.abc import Mapping, Sequence
from typing import NamedTuple

from pyspark.ml.classification import LogisticRegression
from pyspark.ml.feature import CountVectorizerModel
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import (
    aggregate,
    array,
    array_distinct,
    array_intersect,
    array_max,
    array_position,
    avg,
    coalesce,
    col,
    collect_set,
    concat,
    concat_ws,
    exp,
    explode,
    inline,
    lit,
    log,
    min_by,
    pmod,
    posexplode,
    sequence,
    size,
    sort_array,
    split,
    struct,
    transform,
    when,
    xxhash64,
    zip_with,
)

from meterworks.llm.expressions import (
    nested_literal,
    let,
    tokenize_words,
    drop_first,
    array_sum,
)
from meterworks.llm.frames import (
    bounded_sample,
    create_literal_df,
    select_doc_texts,
    stored,
)
from meterworks.llm.license_templates import HARD_NEGATIVES, TEMPLATES
from meterworks.operators.frames import with_columns_computed_once

UNKNOWN = "unknown"
MAX_BACKGROUND = 2_000
MIN_PROBABILITY = 0.5
MIN_SIMILARITY = 0.6

_VARIANTS_PER_TEMPLATE = 40
_WORD_DROPOUT_INTERVAL = 10
_HOLDOUT_INTERVAL = 5
_TEMPERATURES = [0.25, 0.35, 0.5, 0.7, 1.0, 1.4, 2.0, 3.0]
_UNKNOWN_OFFSETS = [-2.0, -1.0, -0.5, 0.0, 0.5, 1.0, 2.0]
_TEMPLATE_BIGRAMS_TYPE = "array<array<string>>"


class LicenseModel(NamedTuple):
    """Trained license classifier parameters.

    Class 0 is unknown. `weights` has one row per n-gram, and `template_pairs` holds each class's templates as bigrams.
    """

    families: list[str]
    vocabulary: list[str]
    weights: list[list[float]]
    intercepts: list[float]
    template_pairs: list[list[list[str]]]
    temperature: float = 1.0
    unknown_offset: float = 0.0


def _split_paragraphs(texts: DataFrame) -> DataFrame:
    """Split texts at line breaks, unless the next line continues in lowercase, as in wrapped license headers."""
    paragraphs = split("text", r"\n(?![ \t#*/]*+[a-z])")
    return texts.select("doc_id", posexplode(paragraphs).alias("paragraph", "text"))


def _bigrams(words: Column) -> Column:
    return transform(
        drop_first(words, 1),
        lambda word, prev_index: concat_ws(" ", words[prev_index], word),
    )


def _in_vocabulary_ngrams(words: Column, vocabulary: Sequence[str]) -> Column:
    """Return the distinct unigrams and bigrams of `words` that are in the vocabulary."""
    return array_distinct(
        F.filter(concat(words, _bigrams(words)), lambda ngram: ngram.isin(*vocabulary))
    )


def _max_containment(words: Column, templates: Column) -> Column:
    """Return the highest fraction of any single template's bigrams found in `words`."""

    def compute_max_score(bigrams: Column) -> Column:
        return array_max(
            transform(
                templates,
                lambda template: size(array_intersect(template, bigrams))
                / size(template),
            )
        )

    return let(_bigrams(words), compute_max_score)


def _logits(ngrams: Column, model: LicenseModel) -> Column:
    weights = nested_literal(
        dict(zip(model.vocabulary, model.weights)), "map<string, array<double>>"
    )
    intercepts = nested_literal(model.intercepts, "array<double>")
    return aggregate(
        ngrams,
        intercepts,
        lambda acc, ngram: zip_with(acc, weights[ngram], lambda a, b: a + b),
    )


def _probabilities(
    logits: Column, temperature: Column, unknown_offset: Column
) -> Column:
    def softmax(scaled: Column) -> Column:
        exp_logits = let(
            array_max(scaled),
            lambda max_logit: transform(scaled, lambda logit: exp(logit - max_logit)),
        )
        return let(
            exp_logits,
            lambda values: let(
                array_sum(values), lambda total: transform(values, lambda x: x / total)
            ),
        )

    def calibrate_logit(logit: Column, label: Column) -> Column:
        return when(label == 0, logit + unknown_offset).otherwise(logit) / temperature

    return let(transform(logits, calibrate_logit), softmax)


def _sample_background(
    texts: DataFrame, template_bigrams: list[list[list[str]]], max_rows: int
) -> DataFrame:
    """Sample and tokenize up to `max_rows` corpus paragraphs, excluding any that resemble a template."""
    paragraphs = stored(
        _split_paragraphs(bounded_sample(texts, "doc_id", max_rows))
        .select("text")
        .distinct()
    )
    sample = with_columns_computed_once(
        bounded_sample(paragraphs, "text", max_rows), words=tokenize_words(col("text"))
    )
    templates = nested_literal(
        [bigrams for family in template_bigrams for bigrams in family],
        _TEMPLATE_BIGRAMS_TYPE,
    )
    return sample.filter(
        _max_containment(col("words"), templates) < MIN_SIMILARITY / 2
    ).select("words")


def _build_training_examples(
    seed_examples: DataFrame, background: DataFrame, vocabulary: Sequence[str]
) -> DataFrame:
    """Build (`label`, `grams`, `held_out`) rows from augmented seed examples and background paragraphs."""
    variants = seed_examples.withColumn(
        "variant", explode(sequence(lit(0), lit(_VARIANTS_PER_TEMPLATE - 1)))
    )
    variants = variants.withColumn(
        "draw", F.abs(F.hash("words", "variant").cast("long"))
    )
    words_after_dropout = F.filter(
        "words",
        lambda _, i: pmod(xxhash64("draw", i), lit(_WORD_DROPOUT_INTERVAL)) != 0,
    )
    hashed_background = background.withColumn(
        "draw", F.abs(F.hash("words").cast("long"))
    )
    # Prepend a background paragraph, chosen by hash bucket, to odd-numbered variants.
    background_by_bucket = hashed_background.groupBy(
        (col("draw") % 256).alias("seat")
    ).agg(min_by("words", "draw").alias("prose"))
    bucketed_variants = variants.withColumn(
        "seat", when(col("variant") % 2 == 1, col("draw") % 256)
    )
    augmented = bucketed_variants.join(background_by_bucket, "seat", "left").select(
        "label",
        concat(coalesce("prose", array()), words_after_dropout).alias("words"),
        "draw",
    )
    examples = augmented.union(hashed_background.select(lit(0), "words", "draw"))
    ngrams = let(col("words"), lambda words: _in_vocabulary_ngrams(words, vocabulary))
    return examples.select(
        "label",
        ngrams.alias("grams"),
        (col("draw") % _HOLDOUT_INTERVAL == 0).alias("held_out"),
    )


def _calibrate_model(model: LicenseModel, held_out: DataFrame) -> LicenseModel:
    """Return the model with the temperature and unknown offset that minimize held-out log loss in a grid search."""
    grid = [
        {"temperature": temperature, "offset": offset}
        for temperature in _TEMPERATURES
        for offset in _UNKNOWN_OFFSETS
    ]
    scored = held_out.select("label", _logits(col("grams"), model).alias("logits"))
    trials = scored.select(
        "*",
        inline(
            nested_literal(grid, "array<struct<temperature double, offset double>>")
        ),
    )
    label_probability = _probabilities(
        col("logits"), col("temperature"), col("offset")
    )[col("label")]
    losses = trials.groupBy("temperature", "offset").agg(
        avg(-log(label_probability + 1e-12)).alias("loss")
    )
    best_params = losses.orderBy("loss", "temperature", "offset").first()
    return model._replace(
        temperature=best_params.temperature, unknown_offset=best_params.offset
    )


def train_license_model(
    docs: DataFrame,
    templates: Mapping[str, Sequence[str]] = TEMPLATES,
    max_background: int = MAX_BACKGROUND,
) -> LicenseModel:
    """Fit and calibrate the classifier on `templates` and at most `max_background` paragraphs of `docs`.

    Templates must have at least two words. If the corpus is empty, the unknown class is trained on hard negatives only.
    """
    families = [UNKNOWN, *templates]
    texts_by_class = [HARD_NEGATIVES, *templates.values()]
    rows = [
        {"label": label, "text": text}
        for label, texts in enumerate(texts_by_class)
        for text in texts
    ]
    seed_examples = create_literal_df(docs.sparkSession, rows, "label int, text string")
    seed_examples = with_columns_computed_once(
        seed_examples, words=tokenize_words(col("text"))
    )
    tokenized_rows = seed_examples.select(
        "label", "words", _bigrams(col("words")).alias("pairs")
    ).collect()
    # Put the most frequent n-grams first, because Spark looks up keys in a literal map by linear scan.
    vocabulary = [
        ngram
        for ngram, _ in Counter(
            ngram for row in tokenized_rows for ngram in row.words + row.pairs
        ).most_common()
    ]
    template_bigrams = [
        [
            sorted(set(row.pairs))
            for row in tokenized_rows
            if label and row.label == label and row.pairs
        ]
        for label in range(len(families))
    ]

    background = _sample_background(
        select_doc_texts(docs), template_bigrams, max_background
    )
    examples = stored(
        _build_training_examples(seed_examples, background, vocabulary)
        .repartition(1)
        .sortWithinPartitions("label", "grams")
    )
    vectorizer = CountVectorizerModel.from_vocabulary(
        vocabulary, inputCol="grams", outputCol="features", binary=True
    )
    estimator = LogisticRegression(
        family="multinomial", regParam=1e-4, standardization=False, maxIter=30
    )
    lr_model = estimator.fit(vectorizer.transform(examples.filter(~col("held_out"))))
    weights = lr_model.coefficientMatrix.toArray().T.tolist()
    intercepts = lr_model.interceptVector.toArray().tolist()
    model = LicenseModel(families, vocabulary, weights, intercepts, template_bigrams)
    return _calibrate_model(model, examples.filter("held_out"))


def classify_paragraphs(
    docs: DataFrame,
    model: LicenseModel,
    min_probability: float = MIN_PROBABILITY,
    min_similarity: float = MIN_SIMILARITY,
) -> DataFrame:
    """Return the predicted `family` and its calibrated `probability` for each zero-indexed `paragraph`.

    The family is unknown unless another class reaches `min_probability`. `similarity` is the fraction of bigrams from
    the family's closest template found in the paragraph, and `confirmed` is true if it reaches `min_similarity`.
    """
    paragraphs = with_columns_computed_once(
        _split_paragraphs(select_doc_texts(docs)), words=tokenize_words(col("text"))
    )
    logits = _logits(_in_vocabulary_ngrams(col("words"), model.vocabulary), model)
    calibration = lit(model.temperature), lit(model.unknown_offset)
    scored = with_columns_computed_once(
        paragraphs.drop("text"), chances=_probabilities(logits, *calibration)
    )
    max_probability = array_max("chances")
    label = (
        when(
            max_probability >= min_probability,
            array_position("chances", max_probability) - 1,
        )
        .otherwise(0)
        .cast("int")
    )
    labelled = with_columns_computed_once(scored, label=label)
    label = col("label")
    templates = nested_literal(
        model.template_pairs, f"array<{_TEMPLATE_BIGRAMS_TYPE}>"
    )[label]
    predictions = labelled.select(
        "doc_id",
        "paragraph",
        nested_literal(model.families, "array<string>")[label].alias("family"),
        col("chances")[label].alias("probability"),
        when(label > 0, _max_containment(col("words"), templates)).alias("similarity"),
    )
    return predictions.withColumn(
        "confirmed", coalesce(col("similarity") >= min_similarity, lit(False))
    )


def aggregate_document_licenses(paragraphs: DataFrame) -> DataFrame:
    """Aggregate the output of `classify_paragraphs` to one row per `doc_id`, even if the input has duplicates.

    `statements` lists the paragraphs assigned a known family, confirmed or not, and `families` lists the confirmed
    families. `license` is the family of the confirmed statement with the highest similarity, with ties going to the
    earliest. It is unknown if no statement is confirmed, including for null and empty texts.
    """
    statement = struct("paragraph", "family", "probability", "similarity", "confirmed")
    doc_statements = paragraphs.groupBy("doc_id").agg(
        (F.max("paragraph") + 1).alias("n_paragraphs"),
        sort_array(collect_set(when(col("family") != UNKNOWN, statement))).alias(
            "statements"
        ),
    )
    confirmed = F.filter("statements", lambda stmt: stmt["confirmed"])
    ranked = transform(
        confirmed,
        lambda stmt, i: struct(stmt["similarity"], -i, stmt["family"].alias("family")),
    )
    return doc_statements.select(
        "doc_id",
        coalesce(array_max(ranked)["family"], lit(UNKNOWN)).alias("license"),
        sort_array(array_distinct(confirmed["family"])).alias("families"),
        "n_paragraphs",
        "statements",
    )
