"""paywatch: screening of bank transaction feeds on Spark.

Transfers are checked against a continuously updated account blacklist,
card transactions are paired with their clients, scored and routed through
a decision table. Every operator is a DataFrame-to-DataFrame function, so
the same code serves batch replays of topic dumps and Structured Streaming.
"""

__version__ = "0.1.0"
