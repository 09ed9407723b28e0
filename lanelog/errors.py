"""Exceptions raised by lanelog jobs."""


class LanelogError(Exception):
    """Base class for all errors raised by this package."""


class InvalidRecordsError(LanelogError):
    """A job in strict mode found invalid input that would otherwise only be quarantined."""


class InvalidRangeError(LanelogError, ValueError):
    """A time range is incomplete, malformed or reversed."""


class MissingHighWaterMarkError(InvalidRangeError):
    """No start was given and the event table has no high-water mark to resume from."""


class InvalidResponseError(LanelogError):
    """A response from the event service is missing or is not valid JSON."""


class BackfillError(LanelogError):
    """Some months of a backfill failed; the rest loaded successfully."""


class BackupNotFoundError(LanelogError):
    """The backup folder contains no completed backup."""


class TableNotFoundError(LanelogError):
    """No table exists at the given path."""


class AlreadyPublishedError(LanelogError):
    """Different content has already been published under the requested name."""
