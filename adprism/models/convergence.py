"""Convergence errors for iterative model fitting."""


class NotConvergedError(RuntimeError):
    """Raised when a fit reaches its iteration limit before meeting its tolerance, leaving no reliable result."""

    def __init__(self, algorithm: str, max_iterations: int) -> None:
        super().__init__(algorithm, max_iterations)

    def __str__(self) -> str:
        return "{} did not converge in {} iterations".format(*self.args)
