"""starmart: a Spark-native retail order warehouse.

Raw order lines, customer accounts and supplier catalog feeds are cleaned,
conformed to a geography reference, modelled as a star schema (six
dimensions and a sales fact), reported on and audited, all as DataFrame
plans that run the same on a laptop or a cluster.
"""

__version__ = "0.1.0"
