"""Access to one capture warehouse folder: its tables, word lists and models."""

from __future__ import annotations

from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from moodlens.functions import constants
from moodlens.operators.scoring import BayesModel, InlineModel, prepare_model, prepare_models
from moodlens.session import new_folder
from moodlens.sources import tables
from moodlens.sources.lexicon import Lexicon, load_lexicon
from moodlens.sources.word_freq import load_word_freq

# The stored model and allocation seed the standard reports use.
DEFAULT_MODEL_ID = 502
DEFAULT_SEED = 42


class Warehouse:
    """Tables of one warehouse folder, with the word lists loaded once."""

    def __init__(self, spark: SparkSession, folder: str, max_inline: int | None = None):
        self.spark = spark
        self.folder = folder
        # Largest word list or model inlined into plans; read when the job runs.
        self.max_inline = constants.MAX_INLINE_ENTRIES if max_inline is None else max_inline

    def table(self, name: str) -> DataFrame:
        return tables.read_table(self.spark, self.folder, name)

    @property
    def tweets(self) -> DataFrame:
        return self.table(tables.TWEETS)

    @property
    def slots(self) -> DataFrame:
        return self.table(tables.REGION_SLOTS)

    @cached_property
    def lexicon(self) -> Lexicon:
        return load_lexicon(self.table(tables.LEXICON_LINES), max_inline=self.max_inline)

    @property
    def word_freq(self) -> DataFrame:
        """(model_id, word, freq) of every stored model."""
        return load_word_freq(self.table(tables.MODEL_LINES))

    def model_ids(self) -> list[int]:
        return [int(r.model_id) for r in
                self.table(tables.MODEL_RUNS).select("model_id").orderBy("model_id").collect()]

    def model(self, model_id: int = DEFAULT_MODEL_ID) -> BayesModel:
        """A stored model: its frequencies and its class counts."""
        runs = self.table(tables.MODEL_RUNS).where(F.col("model_id") == F.lit(model_id)).collect()
        if not runs:
            raise ValueError(f"no stored model {model_id}")
        run = runs[0]
        freq = self.word_freq.where(F.col("model_id") == F.lit(model_id)).select("word", "freq")
        return BayesModel(freq, int(run.n_pos), int(run.n_neg), int(run.n_total))

    def inline_model(self, model_id: int = DEFAULT_MODEL_ID) -> tuple[BayesModel, InlineModel | None]:
        model = self.model(model_id)
        return model, prepare_model(model, self.lexicon, self.max_inline)

    def all_models(self) -> dict[int, tuple[BayesModel, InlineModel | None]]:
        """Every stored model with its inline form, loaded with two small jobs."""
        return prepare_models(self.word_freq, self.table(tables.MODEL_RUNS), self.lexicon, self.max_inline)

    def output(self, purpose: str) -> str:
        return new_folder(self.spark, purpose)
