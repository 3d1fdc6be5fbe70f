"""Structured Streaming jobs over the change feeds and incoming files.

Each job module has a function that builds a ``DataStreamWriter`` from input streams, to be started
with any trigger, and a ``stream_*`` entry point that replays an archived feed through it. ``sql/``
contains the plain SQL equivalent of each final result.
"""
