"""End-to-end outreach runs composed from the operators."""
