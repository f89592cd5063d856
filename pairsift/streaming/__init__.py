"""Structured Streaming jobs.

Each job owns one folder containing its output tables and its checkpoint. `start` returns the
running query and `read` returns the current output. When restarted on the same folder, a job
resumes without losing or duplicating output. No job drops late data, so none sets a watermark; on a
cluster, use the RocksDB state store, as `pairsift.session.build_session` does.
"""
