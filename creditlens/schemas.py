"""Explicit schemas of the input tables and the names the jobs share."""

from pyspark.sql import types as T

TRANSACTIONS = T.StructType(
    [
        T.StructField("TransactionId", T.StringType()),
        T.StructField("BatchId", T.StringType()),
        T.StructField("AccountId", T.StringType()),
        T.StructField("SubscriptionId", T.StringType()),
        T.StructField("CustomerId", T.StringType()),
        T.StructField("CurrencyCode", T.StringType()),
        T.StructField("CountryCode", T.IntegerType()),
        T.StructField("ProviderId", T.StringType()),
        T.StructField("ProductId", T.StringType()),
        T.StructField("ProductCategory", T.StringType()),
        T.StructField("ChannelId", T.StringType()),
        T.StructField("Amount", T.DoubleType()),
        T.StructField("Value", T.DoubleType()),
        T.StructField("TransactionStartTime", T.StringType()),
        T.StructField("PricingStrategy", T.IntegerType()),
        T.StructField("FraudResult", T.IntegerType()),
    ]
)

SCORE_REQUESTS = T.StructType(
    [
        T.StructField("request_id", T.LongType()),
        T.StructField("received_at", T.TimestampType()),
        T.StructField("body", T.StringType()),
    ]
)

MODEL_REGISTRY = T.StructType(
    [
        T.StructField("model_version", T.IntegerType()),
        T.StructField("registered_at", T.TimestampType()),
        T.StructField("alias", T.StringType()),
        T.StructField("n_trees", T.IntegerType()),
        T.StructField("max_depth", T.IntegerType()),
        T.StructField("min_leaf", T.IntegerType()),
        T.StructField("feature_order", T.ArrayType(T.StringType())),
    ]
)

FOREST_NODES = T.StructType(
    [
        T.StructField("model_version", T.IntegerType()),
        T.StructField("tree_id", T.IntegerType()),
        T.StructField("node_id", T.IntegerType()),
        T.StructField("left_child", T.IntegerType()),
        T.StructField("right_child", T.IntegerType()),
        T.StructField("feature", T.StringType()),
        T.StructField("threshold", T.DoubleType()),
        T.StructField("neg_weight", T.DoubleType()),
        T.StructField("pos_weight", T.DoubleType()),
    ]
)

RFM_CENTROIDS = T.StructType(
    [
        T.StructField("labeler_version", T.IntegerType()),
        T.StructField("cluster_id", T.IntegerType()),
        T.StructField("recency_days", T.DoubleType()),
        T.StructField("txn_count", T.DoubleType()),
        T.StructField("amount_sum", T.DoubleType()),
    ]
)

# Model inputs, in the order the forest reads them.
MODEL_FEATURES = ["amount_mean", "avg_momentum", "max_velocity"]
# Request fields, in the order a request (and its audit row) lists them.
REQUEST_FEATURES = ["amount_mean", "max_velocity", "avg_momentum"]
# Recency, frequency and monetary value, as the labeler standardizes them.
RFM_FEATURES = ["recency_days", "txn_count", "amount_sum"]

# Columns the raw-log profile treats as numbers and as categories.
NUMERIC_COLUMNS = ["CountryCode", "Amount", "Value", "PricingStrategy", "FraudResult"]
CATEGORICAL_COLUMNS = [
    "ChannelId",
    "ProductCategory",
    "CurrencyCode",
    "CountryCode",
    "ProviderId",
    "PricingStrategy",
    "FraudResult",
]
