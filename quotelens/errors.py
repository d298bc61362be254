"""Exception types that callers may want to handle separately."""


class ExtractionError(RuntimeError):
    """Reading the source data failed; ``__cause__`` holds the original error."""


class UnresolvedSourceError(ExtractionError):
    """A table, column or SQL statement could not be resolved. Not retryable."""


class CredentialsError(RuntimeError):
    """The model service rejected the credentials, so every other request would also fail."""


class SchemaError(ValueError):
    """A required column is missing or has the wrong data type."""


class InvalidBatchError(ValueError):
    """A pipeline stage returned no DataFrame, or invalid rows that must not be written."""
