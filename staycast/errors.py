"""Exceptions that callers can handle."""


class MissingColumnError(ValueError):
    """A table or file is missing a required column."""


class EmptyDatasetError(ValueError):
    """No training data remains after preprocessing."""


class CheckpointError(ValueError):
    """Checkpoint tensors are missing or incompatible with each other."""


class SizeLimitError(ValueError):
    """Data that must be small, such as the feature list, exceeds its size limit."""


class ConvergenceError(RuntimeError):
    """An iterative fit did not converge within its tolerance."""


class DeliveryError(ValueError):
    """A file in a delivery is missing or cannot be loaded."""
