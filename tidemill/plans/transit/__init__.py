"""Vehicle position reports and bicycle trips."""
