"""streamrelay: Spark jobs for a click-routing stream and a trigger-alert stream.

Two pipelines are built from small ``DataFrame -> DataFrame`` operators:

* clicks to products: decode click records, keep WEB and APP clicks, drop
  APP repeats of one user and payload timestamp for seven days, and route
  every survivor to the product topic named in its own row;
* triggers to alerts: decode trigger records, keep valid START and STOP
  rows, and raise an alert when a START is followed by neither a STOP nor
  another START of the same user and trigger within the wait.

Every operator runs both on a batch table (backfills, audits, replays) and,
where it keeps state, on a Structured Streaming source.
"""

__all__ = ["config"]
