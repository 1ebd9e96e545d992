"""Defaults shared by the jobs.

Durations are in milliseconds, the unit of record times in the jobs' state.
"""

# Time an emitted APP click suppresses repeats of its key.
DEDUP_TTL_MS = 7 * 24 * 60 * 60 * 1000

# Time a START waits for a STOP or a new START before it raises an alert.
ALERT_WAIT_MS = 10 * 60 * 1000

# Consumer group whose committed offsets mark where the jobs resume.
CONSUMER_GROUP = "group_id"

# Topic names of the two inputs and of the alert output.
CLICK_TOPIC = "click-topic"
TRIGGER_TOPIC = "trigger-topic"
ALERT_TOPIC = "alert-topic"

# Platform names a click's platform text is normalised to.
KNOWN_PLATFORMS = ("WEB", "APP", "SMART_TV", "CONSOLE")

# Platforms the click job routes.
ROUTED_PLATFORMS = ("WEB", "APP")

# Trigger statuses the alert job acts on.
KNOWN_STATUSES = ("START", "STOP")
