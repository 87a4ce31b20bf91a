"""Micro-batch jobs that keep feature tables current as files land."""
