"""Audience reports for the partnership and marketing teams."""
