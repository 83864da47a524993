"""Publish listings, price them in event-time windows and report on their traffic."""
