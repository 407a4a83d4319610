"""Ad hoc metric requests against bundled or user-defined models."""
