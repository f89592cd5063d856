"""Materialised results that are updated incrementally from change feeds instead of being rebuilt.

Each class keeps its tables in one `VersionedStore`, so updates are atomic. Every key, including
deleted ones, is stored with the version of its latest change. A late-arriving older change therefore
never overwrites a newer one, and applying changes is idempotent.
"""
