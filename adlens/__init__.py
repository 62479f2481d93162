"""adlens: mobile-advertising log analytics on Spark DataFrames.

The package turns raw comma-separated ad logs into a typed table, reports
request/auction/click funnels and regional counts, tags every event by ad
slot, channel, app, device, keyword and location, links device ids into
persons with a distributed connected-components job, and builds weighted
audience profiles.  Every operator is a ``DataFrame -> DataFrame`` function
or a ``Column`` builder, so Catalyst plans the whole job.
"""

__version__ = "0.1.0"
