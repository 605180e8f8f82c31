import os

import pytest
from pyspark.sql import DataFrameWriter
from pyspark.sql.functions import lit

from eventlens.llm.bpe import Tokenizer
from eventlens.llm.lookup import BROADCAST_CONFIG_KEY
from eventlens.llm.tables import read_corpus_table
from tests.llm.corpus import CONFLICTING_COLUMN_NAMES, DOCUMENT_SCHEMA, EDGE_CASE_ROWS


@pytest.fixture(scope="session")
def sample_dir(data_root) -> str:
    return os.path.join(data_root, "sf0.001")


@pytest.fixture(scope="session")
def sample_texts(spark, sample_dir) -> dict[int, str]:
    return dict(
        read_corpus_table(spark, sample_dir, "documents")["doc_id", "text"].collect()
    )


@pytest.fixture(scope="session")
def tokenizer() -> Tokenizer:
    return Tokenizer.from_file()


@pytest.fixture
def documents(table):
    """``documents("a text", ...)`` creates a documents DataFrame with sequential IDs starting at 0."""
    return lambda *texts: table(
        DOCUMENT_SCHEMA,
        *((doc_id, text, "en", "a") for doc_id, text in enumerate(texts))
    )


@pytest.fixture
def with_clashes():
    """``with_clashes(df, "name", ...)`` adds columns whose names conflict with an operator's own."""

    def add_conflicting_columns(df, *names):
        return df.select(
            "*",
            *(lit("extra").alias(name) for name in (*CONFLICTING_COLUMN_NAMES, *names))
        )

    return add_conflicting_columns


@pytest.fixture
def odd_documents(table, with_clashes):
    return with_clashes(
        table(DOCUMENT_SCHEMA, *EDGE_CASE_ROWS), "kept", "n_tokens", "shard", "secrets"
    )


@pytest.fixture
def tiny_broadcasts(spark):
    """Lower the broadcast limit to a few entries so that lookups also exercise the shuffle path."""
    spark.conf.set(BROADCAST_CONFIG_KEY, "200")
    yield
    spark.conf.unset(BROADCAST_CONFIG_KEY)


@pytest.fixture
def tiny_partitions(spark):
    """Use 16 shuffle partitions and limit AQE coalescing to a few dozen rows per partition."""
    original_partitions = spark.conf.get("spark.sql.shuffle.partitions")
    size_configs = {
        "spark.sql.adaptive.advisoryPartitionSizeInBytes": "1k",
        "spark.sql.adaptive.coalescePartitions.minPartitionSize": "1b",
    }
    for key, value in {"spark.sql.shuffle.partitions": "16", **size_configs}.items():
        spark.conf.set(key, value)
    yield
    spark.conf.set("spark.sql.shuffle.partitions", original_partitions)
    for key in size_configs:
        spark.conf.unset(key)


@pytest.fixture
def planned_steps(spark, monkeypatch):
    """Record the name and schema of each physical plan node for the test's Parquet writes.

    Automatic broadcast joins are disabled, so only explicit hints apply, as with large tables.
    """

    def visit(node):
        if node.nodeName() == "AdaptiveSparkPlan":
            node = node.executedPlan()
        plan_nodes.append((node.nodeName(), node.schema().catalogString()))
        for i in range(node.children().size()):
            visit(node.children().apply(i))

    def record_plan_and_write(writer, path):
        visit(writer._df._jdf.queryExecution().executedPlan())
        original_write(writer, path)

    plan_nodes = []
    original_write = DataFrameWriter.parquet
    monkeypatch.setattr(DataFrameWriter, "parquet", record_plan_and_write)
    spark.conf.set("spark.sql.autoBroadcastJoinThreshold", "-1")
    yield plan_nodes
    spark.conf.unset("spark.sql.autoBroadcastJoinThreshold")
