"""Shopper behaviour analytics: activity, funnels, carts and sessions."""
