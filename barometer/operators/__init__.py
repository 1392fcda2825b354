"""Reusable DataFrame -> DataFrame steps shared by batch plans and streams."""
