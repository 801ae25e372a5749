"""Tables that are updated incrementally as files arrive.

Station-days can arrive weeks late and no row may be dropped, so watermarks are not used. To avoid
unbounded streaming state in Spark, previous state is read from the output tables, and only for the
stations and time ranges affected by each micro-batch.
"""
