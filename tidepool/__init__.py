"""tidepool: batch, stream, event-pattern and graph jobs as PySpark DataFrame functions.

Every operator takes DataFrames (batch or streaming where the semantics allow) and returns a
DataFrame. Library code never collects rows to the driver; ordered and per-key logic is expressed
with windows, joins and aggregates so that Catalyst plans it and hot keys are split by time range.
"""

__version__ = "0.1.0"
