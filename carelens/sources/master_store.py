"""Storage of the master table: Parquet partitioned by billing state.

Writing replaces the whole master. Rows are rebalanced on the state first, so
adaptive execution can split a state that holds a large share of all lines
into several files and merge small states, instead of every task writing a
small file into every state folder. Reading uses the declared schema (no
footer inference, the state type fixed even when a folder name looks
numeric) and puts the columns back in master order; a blank state is stored
in the default partition and so reads back as NULL.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Observation, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from carelens.schema import MASTER_COLUMNS

PARTITION_COLUMN = "PROVIDER_STATE"

_TYPES = {
    "NPI": T.LongType(),
    "ENROLLMENT_RECORD_COUNT": T.LongType(),
    "DISTINCT_ENROLLMENT_TYPES": T.LongType(),
    "DISTINCT_ENROLLMENT_STATES": T.LongType(),
    "TOTAL_BENEFICIARIES": T.DoubleType(),
    "TOTAL_SERVICES": T.DoubleType(),
    "TOTAL_BENEFICIARY_DAY_SERVICES": T.DoubleType(),
    "AVG_SUBMITTED_CHARGE": T.DoubleType(),
    "AVG_MEDICARE_ALLOWED": T.DoubleType(),
    "AVG_MEDICARE_PAYMENT": T.DoubleType(),
    "AVG_STANDARDIZED_PAYMENT": T.DoubleType(),
    "ESTIMATED_TOTAL_MEDICARE_PAYMENT": T.DoubleType(),
    "ESTIMATED_TOTAL_SUBMITTED_CHARGE": T.DoubleType(),
}

# The declared master schema, in master column order.
MASTER_SCHEMA = T.StructType(
    [T.StructField(c, _TYPES.get(c, T.StringType()), True) for c in MASTER_COLUMNS]
)

# The same fields in the order Spark stores them: partition column last.
STORED_SCHEMA = T.StructType(
    [f for f in MASTER_SCHEMA.fields if f.name != PARTITION_COLUMN]
    + [MASTER_SCHEMA[PARTITION_COLUMN]]
)


def write_master(master: DataFrame, path: str, observation: Observation | None = None) -> None:
    """Overwrite ``path`` with ``master``, one folder per billing state.

    Pass an :class:`Observation` built with :func:`observe_master` arguments
    to collect row counts from this same write, without a second pass.
    """
    df = master.select(*MASTER_COLUMNS).hint("rebalance", PARTITION_COLUMN)
    if observation is not None:
        # Counted above the shuffle, in the stage that writes: a task below it
        # that is run again for a lost executor would count its rows twice.
        df = df.observe(observation, *master_metrics())
    (
        df.write.mode("overwrite")
        .partitionBy(PARTITION_COLUMN)
        .parquet(path)
    )


def master_metrics():
    """Counts taken while the master is written: rows, type matches, labels."""
    label = F.col("STATE_MATCH")
    return [
        F.count(F.lit(1)).alias("rows"),
        F.count("ENROLLMENT_PROVIDER_TYPE").alias("type_matched"),
        F.count("ENROLLMENT_RECORD_COUNT").alias("key_matched"),
        F.count_if(label == "MATCH").alias("MATCH"),
        F.count_if(label == "DIFFERENT").alias("DIFFERENT"),
        F.count_if(label == "NO_ENROLLMENT_MATCH").alias("NO_ENROLLMENT_MATCH"),
    ]


def stored_as_declared(spark: SparkSession, path: str) -> bool:
    """Whether the stored files have the master's columns with the declared types."""
    if read_master(spark, path).isEmpty():
        return True
    found = spark.read.option("mergeSchema", True).parquet(path).schema
    # Types of partition columns are guessed from folder names, not stored.
    types = {f.name: f.dataType for f in found if f.name != PARTITION_COLUMN}
    declared = {f.name: f.dataType for f in MASTER_SCHEMA if f.name != PARTITION_COLUMN}
    return types == declared and PARTITION_COLUMN in found.names


def read_master(spark: SparkSession, path: str) -> DataFrame:
    """The stored master with its declared schema, columns in master order."""
    return spark.read.schema(STORED_SCHEMA).parquet(path).select(*MASTER_COLUMNS)
