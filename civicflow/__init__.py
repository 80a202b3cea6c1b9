"""civicflow: Spark-native jobs for metering, payment, trip and price data.

Operators are plain ``DataFrame -> DataFrame`` (or ``Column -> Column``)
functions shared by batch and streaming jobs. Sources and sinks sit at the
edges in :mod:`civicflow.sources`; runnable queries live in
:mod:`civicflow.plans`; streaming drivers live in :mod:`civicflow.streaming`.
"""

__version__ = "0.1.0"
