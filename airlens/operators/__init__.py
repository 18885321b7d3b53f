"""DataFrame → DataFrame operators over an (entity, period, variable, value) panel."""
