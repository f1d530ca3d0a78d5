"""Jobs for the verification checklists stored in sale metadata."""
