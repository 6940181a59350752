"""Transforms that clean raw customers, products and orders to match the warehouse schema."""
