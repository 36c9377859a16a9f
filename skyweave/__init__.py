"""Clean, validate, publish and analyse airline route networks on Apache Spark."""

from skyweave.session import build_session
from skyweave.sources.datasets import Network, Release

__all__ = ["Network", "Release", "build_session"]
