"""Entity-agnostic DataFrame operators.

They take key, time and value columns as arguments, so they serve any entity
and event table (stores and payments here, users and events elsewhere).
"""
