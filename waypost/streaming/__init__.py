"""Tables updated incrementally from incoming event files with Structured Streaming.

Events may be out of order or duplicated. Late events are never dropped, so there are no watermarks. Once all files
are processed, each table matches its batch counterpart.
"""
