"""Warehouse batch jobs: CSV import and export, the two attendance reports and history table maintenance."""
