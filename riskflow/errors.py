"""User-actionable errors. The CLI logs them and exits with status 1."""


class RiskflowError(Exception):
    """Base class for all riskflow errors."""


class MissingInputError(RiskflowError):
    """A required file, table, model or setting does not exist."""


class InvalidModelError(RiskflowError):
    """A saved model exists but is not valid for scoring payments."""


class TrainingDataError(RiskflowError):
    """The data is unsuitable for training, for example because it has no fraud examples."""


class TooLargeError(RiskflowError):
    """Data that must fit in a single process, such as a model, exceeds its size limit."""
