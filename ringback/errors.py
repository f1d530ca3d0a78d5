"""Exception types that callers can handle separately."""


class RingbackError(Exception):
    """Base class for errors raised by this library."""


class MissingColumnError(RingbackError):
    """A source is missing a column required by its declared schema."""


class ColumnNameError(RingbackError):
    """The column names derived from the data collide, or there are too many of them."""


class AnswerConflictError(RingbackError):
    """A phone number has multiple responses to a question when only one is allowed."""


class PublishError(RingbackError):
    """A load failed to complete, leaving the table's previous contents unchanged."""


class NotPublishedError(RingbackError):
    """A job requires a table that has not been published yet."""
