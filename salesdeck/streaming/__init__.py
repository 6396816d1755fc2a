"""Datasets kept current from streams of sales, tickets, lines and payments."""
