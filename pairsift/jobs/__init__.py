"""Batch jobs that read or write text folders, and load text lines into typed tables."""
