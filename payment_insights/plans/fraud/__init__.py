"""Fraud detection: velocity, travel and behaviour rules, case management and wallet networks."""
