"""PySpark jobs for slot-game analytics and exchange order books."""

__version__ = "0.1.0"
