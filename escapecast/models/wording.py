"""Registry of the three text model types, with helpers to score any combination of them."""

from collections.abc import Mapping

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from escapecast.functions.text import combine_text, tokenize, unsplit_tokens
from escapecast.models.applying import with_predictions
from escapecast.models.sequence_text import SequenceTextModel, fit_sequence_classifiers
from escapecast.models.text import TextModel, fit_text_classifiers
from escapecast.models.word_pairs import (
    TERMS_COLUMN,
    WordPairModel,
    fit_word_pair_classifiers,
    with_weighted_terms,
)

DEFAULT_TEXT_MODEL = "regression"
TEXT_MODELS = {
    DEFAULT_TEXT_MODEL: fit_text_classifiers,
    "word_pairs": fit_word_pair_classifiers,
    "network": fit_sequence_classifiers,
}

AnyTextModel = TextModel | WordPairModel | SequenceTextModel


def tokenize_for_model(text_model: str) -> Column:
    """Build ``tokens`` from the text fields in the cheapest representation that the model type supports."""
    return (
        tokenize
        if TEXT_MODELS[text_model] is fit_word_pair_classifiers
        else unsplit_tokens
    )(combine_text())


def with_text_model_inputs(
    df: DataFrame,
    models: Mapping[int, AnyTextModel],
    key: Column,
    tokens: Column | None = None,
) -> tuple[DataFrame, list[Column]]:
    """Return the DataFrame, with ``TERMS_COLUMN`` added if needed, and the models' input columns.

    If ``tokens`` is omitted, it is derived from the text fields.
    """
    tables = {
        model_id: model.term_weights
        for model_id, model in models.items()
        if isinstance(model, WordPairModel)
    }
    tokens = (
        (tokenize if tables else unsplit_tokens)(combine_text())
        if tokens is None
        else tokens
    )
    inputs = [tokens.alias("tokens")] if len(tables) < len(models) else []
    return (
        (with_weighted_terms(df, tables, key, tokens), [*inputs, F.col(TERMS_COLUMN)])
        if tables
        else (df, inputs)
    )


def score_with_text_models(
    df: DataFrame, models: Mapping[int, AnyTextModel], output_col: str = "probability"
) -> DataFrame:
    """Add each record's conversion probability from its cluster's model. Word-pair models also add ``TERMS_COLUMN``."""
    input_df, inputs = with_text_model_inputs(df, models, F.col("cluster_id"))
    return with_predictions(
        input_df,
        output_col,
        models,
        lambda model, batch: model.probabilities(batch),
        inputs,
    )
