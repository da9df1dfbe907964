"""Feature encoding: the train-fitted catalog of features, pruning, and sparse model vectors.

Features are held in long form, one row per non-zero (user, family, value), so a user with a few
products and titles costs a few rows however large the vocabulary. The catalog of features is
fitted on train users only and is the single source of feature order: the model vector of a user
is a count block (numeric columns) followed by an indicator block whose vocabulary is the kept
catalog entries, built by Spark's ``CountVectorizerModel`` from a bounded vocabulary.
"""

from __future__ import annotations

from pyspark.ml.feature import CountVectorizerModel, VectorAssembler
from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F
from pyspark.sql import Window

from ..functions.lookup import bounded_rows, join_lookup

# Separator between family and value inside an indicator token.
TOKEN_SEP = "\u001f"
# Largest indicator vocabulary held in a fitted vector model.
MAX_VOCABULARY = 2_000_000

# Per family: the set column of the user table it is read from.
SET_COLUMNS = {"tier": "tiers", "product": "products", "title": "titles",
               "net": "nettypes", "os": "oses", "os_max": "os_max_set", "net_max": "net_max_set"}


def _as_text_array(c: Column) -> Column:
    return F.transform(c, lambda v: v.cast("string"))


def _indicator_entry(family: str):
    """Array ``transform`` body: a set member as a (family, value, 1) entry."""
    return lambda v: F.struct(F.lit(family).alias("family"), v.alias("value"),
                              F.lit(1).cast("bigint").alias("x"))


def _token(family: str):
    """Array ``transform`` body: a set member as a vocabulary token."""
    return lambda v: F.concat(F.lit(family + TOKEN_SEP), v)


def long_features(users: DataFrame, count_cols: list[str], families: list[str],
                  key: str = "user_id") -> DataFrame:
    """Non-zero features of each user as rows (key, family, value, x).

    Counts give family ``count`` with the column name as value; set families give x = 1 per
    member. Zero counts and empty sets give no rows.
    """
    entries = []
    for c in count_cols:
        entries.append(F.array(F.struct(F.lit("count").alias("family"), F.lit(c).alias("value"),
                                        F.col(c).cast("bigint").alias("x"))))
    for fam in families:
        entries.append(F.transform(_as_text_array(F.col(SET_COLUMNS[fam])), _indicator_entry(fam)))
    flat = F.flatten(F.array(*entries)) if entries else F.array()
    return (users.select(key, F.explode(flat).alias("e"))
            .select(key, "e.family", "e.value", "e.x")
            .filter(F.col("x").isNotNull() & (F.col("x") != 0)))


def set_vocabulary(users: DataFrame, families: list[str]) -> DataFrame:
    """(family, value) of every member of the given set families over ``users``."""
    return long_features(users, [], families).select("family", "value").distinct()


def safe_name(family: Column, value: Column) -> Column:
    """``<family>_<value>`` with dots and spaces as ``_`` and a trailing ``\\N`` as ``N``."""
    raw = F.concat(family, F.lit("_"), value)
    raw = F.regexp_replace(raw, r"\\N$", "N")
    return F.regexp_replace(raw, r"[. ]", "_")


def feature_catalog(users: DataFrame, count_cols: list[str], families: list[str]) -> DataFrame:
    """One row per feature present in ``users`` (train): family, value, model-safe name, n_users.

    Count features are listed whether or not any user has them non-zero. A name that is not
    plain ASCII letters, digits and ``_``, or that two features share, is replaced by the family
    and a hash of the value, so names stay distinct and safe for any model format.
    """
    long = long_features(users, count_cols, families)
    counts = long.groupBy("family", "value").agg(F.count(F.lit(1)).alias("n_users"))
    count_rows = users.sparkSession.createDataFrame([("count", c) for c in count_cols],
                                                    "family string, value string")
    # Added as rows rather than joined, so that the users are read once.
    present = counts.unionByName(count_rows.withColumn("n_users", F.lit(0).cast("bigint"))) \
        .groupBy("family", "value").agg(F.sum("n_users").alias("n_users"))
    plain = safe_name(F.col("family"), F.col("value"))
    shared = F.count(F.lit(1)).over(Window.partitionBy(plain))
    hashed = F.concat(F.col("family"), F.lit("_h"), F.substring(F.sha2(F.col("value"), 256), 1, 16))
    return present.withColumn("name", F.when(plain.rlike(r"\A[A-Za-z0-9_]+\z") & (shared == 1), plain)
                              .otherwise(hashed)).select("family", "value", "name", "n_users")


def prune_catalog(catalog: DataFrame, n_train_users: int, min_share: float) -> DataFrame:
    """Mark each feature kept when more than ``min_share`` of train users have it non-zero."""
    return catalog.select("family", "value", "n_users",
                          F.lit(n_train_users).cast("bigint").alias("n_train_users"),
                          (F.col("n_users") > F.lit(min_share * n_train_users)).alias("kept"))


def kept_features(long: DataFrame, pruning: DataFrame) -> DataFrame:
    """Long features restricted to kept catalog entries (a size-checked broadcast semi join)."""
    kept = pruning.filter("kept").select("family", "value")
    return (join_lookup(long, kept, ["family", "value"], "left_semi")
            .select("user_id", "family", "value", "x"))


class FeatureSpace:
    """The fitted feature layout: kept count columns, then kept indicator tokens, in order."""

    def __init__(self, count_cols: list[str], indicators: list[tuple[str, str]], names: dict):
        self.count_cols = count_cols
        self.indicators = indicators
        self.names = names

    @classmethod
    def fit(cls, pruning: DataFrame, catalog: DataFrame, count_order: list[str]) -> FeatureSpace:
        kept = pruning.filter("kept").join(catalog.select("family", "value", "name"),
                                           ["family", "value"])
        rows = bounded_rows(kept.select("family", "value", "name"), MAX_VOCABULARY,
                            "kept feature vocabulary")
        names = {(r["family"], r["value"]): r["name"] for r in rows}
        kept_counts = [c for c in count_order if ("count", c) in names]
        indicators = sorted((r["family"], r["value"]) for r in rows if r["family"] != "count")
        return cls(kept_counts, indicators, names)

    @property
    def tokens(self) -> list[str]:
        return [f"{f}{TOKEN_SEP}{v}" for f, v in self.indicators]

    def feature_names(self) -> list[tuple[str, str, str]]:
        """(family, value, name) in vector order."""
        out = [("count", c, self.names[("count", c)]) for c in self.count_cols]
        out += [(f, v, self.names[(f, v)]) for f, v in self.indicators]
        return out

    def size(self) -> int:
        return len(self.count_cols) + len(self.indicators)

    def user_vectors(self, users: DataFrame, families: list[str], key: str = "user_id",
                     out_col: str = "user_vec") -> DataFrame:
        """Each user's sparse vector in this layout; values outside the vocabulary are ignored."""
        token_arrays = [F.transform(_as_text_array(F.col(SET_COLUMNS[f])), _token(f))
                        for f in families]
        with_tokens = users.withColumn(
            "__tokens", F.flatten(F.array(*token_arrays)) if token_arrays
            else F.array().cast("array<string>"))
        cols = list(self.count_cols)
        if self.indicators:
            vectorizer = CountVectorizerModel.from_vocabulary(
                self.tokens, inputCol="__tokens", outputCol="__indicators", binary=True)
            with_tokens = vectorizer.transform(with_tokens)
            cols.append("__indicators")
        casted = with_tokens.withColumns({c: F.col(c).cast("double") for c in self.count_cols})
        if not cols:
            raise ValueError("no features are kept")
        assembled = VectorAssembler(inputCols=cols, outputCol=out_col, handleInvalid="keep") \
            .transform(casted)
        return assembled.drop("__tokens", "__indicators")
