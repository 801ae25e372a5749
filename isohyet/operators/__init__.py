"""DataFrame-to-DataFrame transformations.

By convention, a ``measurements`` argument is the unfiltered stored table. An ``observations``
argument has passed through :func:`isohyet.operators.filters.filter_usable`: every row has a station
and a local time, and no reading is NaN.
"""
