"""Input readers and settings shared by the built-in queries."""

from pyspark.sql import DataFrame, SparkSession

from hingeline.operators.configs import requested_configs
from hingeline.operators.models import class_models, filter_valid_models
from hingeline.operators.networks import Network, dense_network
from hingeline.operators.samples import filter_labelled_rows
from hingeline.sources.catalog import read_table

WIDTH = 256
CLASS1 = "moss_terrier"
CLASS2 = "fen_spaniel"


def read_samples(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the labelled feature rows. Vector validation is left to downstream operators."""
    return filter_labelled_rows(read_table(spark, data_dir, "feature_vectors"))


def read_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read all valid saved models."""
    return filter_valid_models(read_table(spark, data_dir, "saved_models"), WIDTH)


def read_class_models(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the default one-vs-all model for each class."""
    return class_models(read_table(spark, data_dir, "saved_models"), WIDTH)


def read_configs(spark: SparkSession, data_dir: str) -> DataFrame:
    """Read the distinct configs from the experiment requests."""
    return requested_configs(read_table(spark, data_dir, "experiment_requests"))


def read_network(spark: SparkSession, data_dir: str) -> Network:
    """Load the dataset's network, truncated at the penultimate layer."""
    return dense_network(read_table(spark, data_dir, "network_units"))
