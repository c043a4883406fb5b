"""DataFrame -> DataFrame operators over videos, comments, hits and pages."""
