"""Inputs and outputs: table folders, request building, fetching and JDBC."""
