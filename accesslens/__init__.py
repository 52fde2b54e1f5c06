"""accesslens: web access-log analytics as Spark DataFrame jobs.

Raw access-log lines are parsed into typed requests, tagged with the tenant
and site that registered their file, and turned into rankings, reports,
traffic summaries and live streams.  Every public function takes and returns
DataFrames (or writes tables) so the work is planned by Catalyst and runs on
the cluster; nothing is collected to the driver.
"""

__version__ = "0.1.0"
