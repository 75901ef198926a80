"""curato: a Spark-native pipeline for a ticket vendor's exhibition catalogue.

Landed JSON feeds (listings, summaries, places, prices, best prices and
booking statistics) become typed batches; batches are merged into four
latest-state and daily-snapshot tables; staging models and marts are
rebuilt from those tables; data-quality checks run over all of them.

Everything is expressed with DataFrame and Spark SQL primitives so that
Catalyst plans it and it scales with the cluster.
"""

__version__ = "0.1.0"
