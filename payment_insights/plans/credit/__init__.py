"""Lending: affordability, scorecard decisions and loan portfolio performance."""
