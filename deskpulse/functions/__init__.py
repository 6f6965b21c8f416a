"""Reusable column expressions: text cleaning, ticket times, exact rates and business rules."""
