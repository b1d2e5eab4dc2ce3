"""Vectorised class selection and train/test splitting for multiple configs."""

import numpy as np
from pyspark.sql import Column
from pyspark.sql.functions import array, array_distinct, col, lit, struct, when

from hingeline.schemas import ALL

TRAIN, TEST, BOTH = "train", "test", "both"
# A config either splits by index threshold or holds out one fold of the indices. With
# `pair_only`, class2 is treated as a literal class name, even if that name is `All`.
SPLIT_COLUMNS = ("class1", "class2", "pair_only", "nb_training_data", "n_folds", "fold")
ALL_CLASSES = -1


class Splits:
    """Class selections, labels and train/test split rules for a list of configs."""

    def __init__(self, configs: list[dict]):
        class_names = sorted(
            {config[column] for config in configs for column in ("class1", "class2")}
        )
        self.codes = {name: code for code, name in enumerate(class_names)}
        self.first = np.array([self.codes[c["class1"]] for c in configs])
        is_one_vs_rest = [
            c["class2"] == ALL and not c.get("pair_only") for c in configs
        ]
        self.second = np.where(
            is_one_vs_rest, ALL_CLASSES, [self.codes[c["class2"]] for c in configs]
        )
        self.by_fold = "fold" in configs[0]
        rule_columns = ("n_folds", "fold") if self.by_fold else ("nb_training_data",)
        self.rule = np.array(
            [[config[name] for config in configs] for name in rule_columns], np.int32
        )

    def sides(self, class_name: str | None) -> np.ndarray:
        """Return the class's signed label per config: -1 for class1, 0 if unused, otherwise 1."""
        code = self.codes.get(class_name, len(self.codes))
        matches_class2 = (self.second == code) | (self.second == ALL_CLASSES)
        return np.where(self.first == code, -1.0, matches_class2)

    def trains(
        self, sample_indices: np.ndarray, config_indices: np.ndarray
    ) -> np.ndarray:
        """Return a samples x configs boolean mask that is true for training samples."""
        rule = self.rule[:, config_indices]
        if self.by_fold:
            return sample_indices[:, None] % rule[0] != rule[1]
        return sample_indices[:, None] <= rule[0]


def scope(class_name: Column | None = None) -> Column:
    """Build a join key for one class, or for all classes if the name is null.

    Joining on `class_name IN (class1, class2) OR class2 = 'All'` would need a nested loop join.
    Emitting rows under both scopes allows an equi-join, and the struct makes the key null-safe.
    """
    return struct(lit(class_name).cast("string").alias("name"))


def scopes_used(columns: list[str]) -> Column:
    """Return an array of the one or two scope keys that cover a config's samples."""
    is_one_vs_rest = col("class2") == ALL
    if "pair_only" in columns:
        is_one_vs_rest &= ~col("pair_only")
    pair_scopes = array_distinct(array(scope(col("class1")), scope(col("class2"))))
    return when(is_one_vs_rest, array(scope())).otherwise(pair_scopes)


def class_group(splits: Splits) -> Column:
    """Return the class name as a grouping key, or null if no config names that class.

    Unreferenced classes can share a group because the configs do not distinguish between them.
    """
    class_name = col("class_name")
    return when(class_name.isin(list(splits.codes)), class_name)


def build_sample_filter(splits: Splits, part: str) -> Column:
    """Build a filter for the samples in any config's `part`, kept simple for predicate pushdown."""
    class_filter = lit(True)
    if ALL_CLASSES not in splits.second:
        class_filter = col("class_name").isin(list(splits.codes))
    if splits.by_fold or part == BOTH:
        return class_filter
    if part == TRAIN:
        return class_filter & (col("sample_index") <= int(splits.rule.max()))
    return class_filter & (col("sample_index") > int(splits.rule.min()))
