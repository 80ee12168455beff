"""creditlens: behavioural credit-risk analytics on Spark.

Transaction logs become per-account features, proxy risk labels, random-forest
scores with exact Shapley explanations, and profile tables; scoring requests
are validated, decided and audited in batch or as a stream.
"""

__version__ = "0.1.0"
