"""The task count per training iteration depends on the number of examples, not on the input partition count."""

from marketspark.models import linear
from marketspark.plans.train import train_logistic, validate_logistic


def test_training_on_small_dataset_uses_one_partition_per_core(
    spark, store, monkeypatch
):
    n_cores = spark.sparkContext.defaultParallelism
    original_fit = linear.fit
    partition_counts = []

    def fit_spy(examples):
        partition_counts.append(examples.rdd.getNumPartitions())
        return original_fit(examples)

    monkeypatch.setattr(linear, "fit", fit_spy)
    examples = spark.range(700, numPartitions=4 * n_cores).selectExpr(
        "date_add('2022-01-01', int(id)) AS date",
        "date_add('2022-01-02', int(id)) AS label_date",
        "id % 5 / 100 AS return_5d",
        "id % 7 / 100 AS volatility_20d",
        "id % 11 / 10 AS momentum_14d",
        "array('bull', 'bear', 'sideways')[id % 3] AS actual",
    )
    train_logistic(store, examples, "v")
    validate_logistic(store, examples, "v")
    assert partition_counts == [n_cores, n_cores]
