"""Fraud, credit, revenue and engagement analytics for a wallet and lending business."""

__version__ = "0.1.0"
