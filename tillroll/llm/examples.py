"""Sample a bounded number of labelled documents for classifier training."""

from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.functions import avg, broadcast, col, struct, xxhash64

MAX_EXAMPLES = 10_000


def sample_labelled_documents(
    docs: DataFrame, labels: DataFrame, max_examples: int
) -> DataFrame:
    """Return up to `max_examples` documents with their `quality` label, sampled by the hash of `doc_id`.

    Labels other than 0 and 1, labels without a matching document and ids with conflicting labels are ignored. Rows are
    deduplicated by `doc_id`, keeping the row that sorts last.
    """
    mean_labels = (
        labels.filter(col("quality").isin(0, 1))
        .groupBy("doc_id")
        .agg(avg("quality").alias("quality"))
    )
    valid_labels = mean_labels.filter(col("quality").isin(0, 1)).join(
        docs.select("doc_id").distinct(), "doc_id", "left_semi"
    )
    sampled_labels = valid_labels.orderBy(xxhash64("doc_id"), "doc_id").limit(
        max_examples
    )
    examples = docs.drop("quality").join(broadcast(sampled_labels), "doc_id")
    return (
        examples.groupBy("doc_id").agg(F.max(struct("*")).alias("row")).select("row.*")
    )
