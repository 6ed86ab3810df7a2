"""klaxon: the effective state of every alarm of a monitored system, computed with
Spark from keyed change logs of registrations, activations and overrides."""
