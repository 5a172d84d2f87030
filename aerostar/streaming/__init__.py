"""Structured Streaming jobs over the landing zone.

Landed documents are read as file streams in landing order. Jobs whose
result depends on which landing of a path is current (staging, the star,
hourly counters) use the stream only to learn which hours changed, and in
each micro-batch recompute exactly those hours from all current files,
replacing their partitions. That makes every batch idempotent: a restart
that replays a batch, a late file, a rewrite of a path, or a weather file
arriving after its readings all end in the same rows as a batch job.
Jobs with small keyed state (latest value per sensor, last landing per
station) use streaming aggregations; per-landing rules use a stateless
stream into an exactly-once file sink.
"""
