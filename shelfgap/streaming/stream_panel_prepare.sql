SELECT * FROM ${panel_prepare}
