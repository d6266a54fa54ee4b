"""Plain Python reference implementations of each job, sharing no code with the library."""

from tests.brute_force import agents, calls, research, search, submissions, text, values
from tests.brute_force.common import EXPECTED

__all__ = [
    "EXPECTED",
    "agents",
    "calls",
    "research",
    "search",
    "submissions",
    "text",
    "values",
]
